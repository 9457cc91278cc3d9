SELECT track_id, genre, popularity,
       row_number() OVER (ORDER BY popularity DESC, track_id NULLS FIRST) AS overall_place,
       row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, track_id NULLS FIRST) AS genre_place
FROM {{dedup_tracks}}
WHERE popularity IS NOT NULL
