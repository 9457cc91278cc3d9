SELECT track_id, genre, popularity,
       CASE WHEN popularity >= p90 THEN 'Real Hit' WHEN popularity >= p75 THEN 'Almost Hit'
            WHEN popularity >= p50 THEN 'Middle' ELSE 'Low' END AS tier,
       popularity - avg(popularity) OVER (PARTITION BY genre) AS delta_vs_genre
FROM {{scored_tracks}}
JOIN {{genre_percentiles}} USING (genre)
