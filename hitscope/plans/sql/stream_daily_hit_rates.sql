SELECT fetched_at::DATE AS fetch_date, genre, count(*) AS reading_count,
       count(*) FILTER (popularity >= hit_min) AS hit_count, 100 * hit_count / reading_count AS hit_rate,
       avg(popularity) AS avg_popularity
FROM (SELECT DISTINCT * FROM track_refreshes WHERE fetched_at IS NOT NULL)
JOIN hit_thresholds USING (genre)
GROUP BY fetch_date, genre
