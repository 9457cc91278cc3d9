SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY hit_rate DESC, key))::INTEGER AS rank_in_genre,
       key, total_tracks, hit_rate
FROM (
    SELECT genre, key, count(*) AS total_tracks, round(10000 * count(*) FILTER (hit) / count(*)) / 100 AS hit_rate
    FROM {{judged_tracks}}
    GROUP BY genre, key
)
WHERE key <> '' AND total_tracks >= 30
QUALIFY rank_in_genre <= 5
