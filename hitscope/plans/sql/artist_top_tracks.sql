SELECT artist_name,
       (row_number() OVER (PARTITION BY artist_name ORDER BY popularity DESC, track_id NULLS FIRST))::INTEGER
           AS rank_in_artist,
       track_id, track_name, popularity, avg(popularity) OVER (PARTITION BY artist_name) AS artist_avg,
       popularity - artist_avg AS delta_vs_artist
FROM {{credited_tracks}}
QUALIFY rank_in_artist <= 3
