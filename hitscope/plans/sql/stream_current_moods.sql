SELECT genre, mood, count(*) AS track_count, avg(popularity) AS avg_popularity
FROM {{newest_readings}}
JOIN {{mood_quadrants}} ON energetic = (energy >= 0.5) AND happy = (valence >= 0.5)
WHERE genre IN ('Pop', 'Rap')
GROUP BY genre, mood
