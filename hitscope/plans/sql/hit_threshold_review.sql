WITH shares AS (
    SELECT genre, avg((popularity >= hit_min)::INTEGER) AS hit_share
    FROM {{scored_tracks}}
    JOIN hit_thresholds USING (genre)
    GROUP BY genre
)
SELECT genre, coalesce(track_count, 0) AS track_count, p50, p75, p90, near_hit_min, hit_min, hit_share,
       hit_min - p90 AS hit_gap
FROM {{genre_percentiles}}
FULL JOIN hit_thresholds USING (genre)
LEFT JOIN shares USING (genre)
