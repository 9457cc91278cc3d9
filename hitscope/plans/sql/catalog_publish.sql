SELECT genre, count(*) AS track_count, count(DISTINCT artist_name) AS artist_count,
       sum(popularity)::BIGINT AS popularity_sum, sum(duration_ms)::BIGINT AS duration_ms_sum
FROM {{dedup_tracks}}
GROUP BY genre
