-- The two best emerging artists of every genre.
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY avg(popularity) DESC, count(*), artist_name))::INTEGER
           AS rank_in_genre,
       artist_name, count(*) AS track_count, round(100 * sum(popularity) / count(*)) / 100 AS avg_popularity,
       max(popularity) AS peak_popularity
FROM {{credited_tracks}}
GROUP BY genre, artist_name
HAVING track_count <= 5 AND sum(popularity) >= 60 * track_count
QUALIFY rank_in_genre <= 2
