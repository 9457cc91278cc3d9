SELECT genre, feature,
       count(value) FILTER (popularity >= hit_min) AS real_count,
       count(value) FILTER (popularity < hit_min) AS almost_count,
       avg(value) FILTER (popularity >= hit_min) AS real_mean,
       avg(value) FILTER (popularity < hit_min) AS almost_mean,
       real_mean - almost_mean AS gap
FROM {{track_measures}}
JOIN hit_thresholds USING (genre)
WHERE popularity >= near_hit_min
  AND feature IN ('duration_ms', 'danceability', 'energy', 'loudness', 'tempo', 'valence', 'speechiness')
GROUP BY genre, feature
