-- Each track's latest reading that has a time and a popularity.
SELECT *
FROM track_refreshes
WHERE track_id IS NOT NULL AND fetched_at IS NOT NULL AND popularity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, refresh_id DESC) = 1
