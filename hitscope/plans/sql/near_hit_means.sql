-- The number and unrounded mean sound of the hits and the almost-hits of Pop and Rap.
SELECT genre, hit, count(*) AS track_count,
       avg(COLUMNS(['duration_ms', 'danceability', 'energy', 'loudness', 'tempo', 'valence', 'speechiness']))
FROM {{judged_tracks}}
WHERE popularity >= near_hit_min
GROUP BY genre, hit
