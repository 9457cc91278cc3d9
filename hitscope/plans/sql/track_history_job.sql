WITH moments AS (
    SELECT track_id, fetched_at, genre, popularity
    FROM track_refreshes
    WHERE track_id IS NOT NULL AND fetched_at IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, fetched_at ORDER BY refresh_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY track_id) AS readings
    FROM moments
    WINDOW in_time AS (PARTITION BY track_id ORDER BY fetched_at)
    QUALIFY genre IS DISTINCT FROM lag(genre) OVER in_time OR popularity IS DISTINCT FROM lag(popularity) OVER in_time
)
SELECT track_id, (row_number() OVER in_time)::INT AS version_no, genre, popularity,
    fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to,
    coalesce(lead(place) OVER in_time, readings + 1) - place AS reading_count,
    popularity::BIGINT - lag(popularity) OVER in_time AS popularity_change
FROM starts
WINDOW in_time AS (PARTITION BY track_id ORDER BY fetched_at)
