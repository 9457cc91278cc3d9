WITH readings AS (
    SELECT DISTINCT refresh_id, fetched_at, track_id, genre, popularity
    FROM track_refreshes
    WHERE track_id IS NOT NULL AND fetched_at IS NOT NULL AND popularity IS NOT NULL
), ends AS (
    SELECT track_id, last(genre ORDER BY fetched_at, refresh_id) AS genre, count(*) AS reading_count,
           first(popularity ORDER BY fetched_at, refresh_id) AS first_popularity,
           last(popularity ORDER BY fetched_at, refresh_id) AS latest_popularity
    FROM readings
    GROUP BY track_id
)
SELECT ends.*,
       (SELECT min(fetched_at) FROM readings WHERE readings.track_id = ends.track_id AND popularity >= hit_min)
           AS first_hit_at
FROM ends
JOIN hit_thresholds USING (genre)
WHERE first_popularity < hit_min AND latest_popularity >= hit_min
