WITH charted AS (
    SELECT genre, key, popularity FROM {{scored_tracks}} WHERE trim(key, ' ') <> ''
), grid AS (
    SELECT genre, unnest((SELECT list(DISTINCT key) FROM charted)) AS key FROM (SELECT DISTINCT genre FROM charted)
)
SELECT genre, key, count(popularity) AS track_count, coalesce(avg(popularity), 0) AS avg_popularity
FROM grid
LEFT JOIN charted USING (genre, key)
GROUP BY genre, key
