-- Percentile k of a genre's n scored tracks is the popularity at position ceil(k * n / 100).
SELECT genre,
       scores[(50 * track_count + 99) // 100] AS p50,
       scores[(75 * track_count + 99) // 100] AS p75,
       scores[(90 * track_count + 99) // 100] AS p90,
       track_count
FROM (
    SELECT genre, list(popularity ORDER BY popularity) AS scores, count(*) AS track_count
    FROM {{scored_tracks}}
    GROUP BY genre
)
