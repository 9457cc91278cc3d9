WITH effects AS (
    SELECT genre, feature,
           avg(value) FILTER (popularity >= p90) AS hit_mean,
           avg(value) FILTER (popularity < p90) AS non_hit_mean,
           -- DuckDB refuses the deviation of values that are not finite.
           (hit_mean - non_hit_mean)
               / if(bool_and(isfinite(value)), nullif(stddev_samp(value) FILTER (isfinite(value)), 0), 'NaN')
               AS effect_size
    FROM {{track_measures}}
    JOIN {{genre_percentiles}} USING (genre)
    WHERE popularity IS NOT NULL
    GROUP BY genre, feature
)
SELECT *,
       (row_number() OVER (PARTITION BY genre ORDER BY round(abs(effect_size), 9) DESC NULLS LAST, feature))::INTEGER
           AS rank_in_genre
FROM effects
