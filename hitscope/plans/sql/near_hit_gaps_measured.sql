-- Each genre's percentiles take the place of the hand-kept cut-offs.
WITH hit_thresholds AS (
    SELECT genre, p75 AS near_hit_min, p90 AS hit_min FROM {{genre_percentiles}}
)
SELECT * FROM {{near_hit_gaps_all_genres}}
