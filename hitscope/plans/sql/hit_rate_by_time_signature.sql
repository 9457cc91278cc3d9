SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY hit_rate DESC, time_signature))::INTEGER AS rank_in_genre,
       time_signature, total_tracks, hit_rate
FROM (
    SELECT genre, time_signature, count(*) AS total_tracks,
           round(10000 * count(*) FILTER (hit) / count(*)) / 100 AS hit_rate
    FROM {{judged_tracks}}
    GROUP BY genre, time_signature
)
WHERE time_signature <> '' AND total_tracks >= 30
