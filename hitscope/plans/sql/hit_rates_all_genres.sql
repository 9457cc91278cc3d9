WITH judged AS (
    SELECT genre, key, mode, time_signature, popularity >= hit_min AS hit,
           round(10000 * count(*) FILTER (popularity >= hit_min) OVER whole / count(*) OVER whole) / 100
               AS genre_hit_rate
    FROM {{dedup_tracks}}
    JOIN hit_thresholds USING (genre)
    WINDOW whole AS (PARTITION BY genre)
)
SELECT genre, attribute, category, count(*) AS total_tracks, count(*) FILTER (hit) AS hit_count,
       round(10000 * hit_count / total_tracks) / 100 AS hit_rate, genre_hit_rate
FROM judged UNPIVOT (category FOR attribute IN (key, mode, time_signature))
WHERE category <> ''
GROUP BY genre, attribute, category, genre_hit_rate
HAVING total_tracks >= 30
