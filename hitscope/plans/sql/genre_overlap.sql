WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS size
    FROM (SELECT DISTINCT track_id, genre FROM tracks WHERE track_id IS NOT NULL AND trim(genre, ' ') <> '')
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shared_tracks, a.size AS tracks_a, b.size AS tracks_b,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM listed AS a
JOIN listed AS b ON a.track_id = b.track_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
