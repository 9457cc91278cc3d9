SELECT genre, feature, count(*) FILTER (isfinite(value)) AS pair_count,
       nullif(corr(value, popularity) FILTER (isfinite(value)), 'NaN') AS correlation
FROM {{track_measures}}
WHERE popularity IS NOT NULL AND trim(genre, ' ') <> ''
GROUP BY genre, feature
