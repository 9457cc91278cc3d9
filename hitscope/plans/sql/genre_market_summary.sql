SELECT genre, count(*) AS track_count, count(*) / sum(count(*)) OVER () AS market_share,
       avg(popularity) AS avg_popularity, stddev_samp(popularity) AS popularity_stddev,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM {{scored_tracks}}
GROUP BY genre
