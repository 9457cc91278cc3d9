WITH market AS (
    SELECT genre, count(*) AS track_count, stddev_samp(popularity) AS deviation,
           round(100 * sum(popularity) / count(*)) AS hundredths,
           sum(count(*)) OVER () AS market_size, avg(count(*)) OVER () AS mean_size
    FROM {{scored_tracks}}
    GROUP BY genre
    HAVING count(*) >= 100 AND avg(popularity) > 30
), scores AS (
    SELECT genre, track_count, hundredths / 100 AS avg_popularity, round(deviation, 2) AS popularity_stddev,
           round(hundredths * (market_size - track_count) / market_size) / 100 AS opportunity_score
    FROM market
    WHERE track_count < mean_size
)
SELECT (row_number() OVER (ORDER BY opportunity_score DESC, genre))::INTEGER AS place, * FROM scores
