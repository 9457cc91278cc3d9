SELECT genre, feature, value_count,
       sorted[(50 * value_count + 99) // 100] AS p50,
       sorted[(75 * value_count + 99) // 100] AS p75,
       sorted[(90 * value_count + 99) // 100] AS p90
FROM (
    SELECT genre, feature, list(value ORDER BY value) AS sorted, count(*) AS value_count
    FROM {{track_measures}}
    WHERE trim(genre, ' ') <> '' AND NOT isnan(value)
    GROUP BY genre, feature
)
