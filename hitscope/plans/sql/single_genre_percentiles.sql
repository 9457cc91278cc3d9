SELECT genre, p50, p75, p90, coalesce(track_count, 0) AS track_count
FROM (VALUES ('R&B')) AS wanted (genre)
LEFT JOIN {{genre_percentiles}} USING (genre)
