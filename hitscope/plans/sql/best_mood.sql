SELECT genre, mood, round(100 * sum(popularity) / count(*)) / 100 AS avg_popularity, count(*) AS track_count
FROM {{mood_tracks}}
GROUP BY genre, mood
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY avg(popularity) DESC, mood) = 1
