SELECT coalesce(genre, 'all') AS scope, count(*) AS row_count, avg(popularity) AS mean_popularity,
       stddev_samp(popularity) AS stddev_popularity, min(popularity)::INTEGER AS min_popularity,
       max(popularity)::INTEGER AS max_popularity
FROM {{model_rows}}
GROUP BY ROLLUP (genre)
