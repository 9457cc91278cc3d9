WITH listed AS (
    SELECT genre, count(*) AS listed_rows, avg(popularity) AS listed_avg,
           count(DISTINCT track_id) + bool_or(track_id IS NULL)::INTEGER AS listed_tracks
    FROM tracks
    GROUP BY genre
), kept AS (
    SELECT genre, count(*) AS size, avg(popularity) AS kept_avg FROM {{dedup_tracks}} GROUP BY genre
)
SELECT listed.genre, listed_rows, listed_tracks, coalesce(size, 0) AS kept_tracks,
       listed_tracks - kept_tracks AS lost_tracks, listed_avg, kept_avg
FROM listed
LEFT JOIN kept ON listed.genre IS NOT DISTINCT FROM kept.genre
