SELECT artist_name, count(*) AS track_count, count(DISTINCT genre) FILTER (trim(genre, ' ') <> '') AS genre_count,
       avg(popularity) AS avg_popularity, max(popularity) AS peak_popularity,
       count(*) FILTER (popularity >= hit_min) AS hit_count, track_count <= 5 AND avg_popularity >= 60 AS emerging
FROM {{credited_tracks}}
LEFT JOIN hit_thresholds USING (genre)
GROUP BY artist_name
