SELECT genre, mood_order, mood, round(100 * sum(popularity) / count(*)) / 100 AS avg_popularity,
       count(*) AS track_count
FROM {{mood_tracks}}
GROUP BY ALL
