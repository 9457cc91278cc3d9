WITH RECURSIVE spellings AS (
    SELECT DISTINCT track_id, trim(artist_name, ' ') AS artist, trim(track_name, ' ') AS title
    FROM tracks
    WHERE artist <> '' AND title <> ''
), links AS (
    SELECT DISTINCT one.track_id, other.track_id AS other_id
    FROM spellings AS one JOIN spellings AS other USING (artist, title)
), reached(track_id, origin) AS (
    SELECT DISTINCT track_id, track_id FROM tracks WHERE track_id IS NOT NULL
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (track_id) WHERE other_id > origin
)
SELECT track_id, song_id, count(*) OVER song AS release_count, popularity, avg(popularity) OVER song AS song_popularity,
    row_number() OVER (PARTITION BY song_id ORDER BY popularity DESC NULLS LAST, track_id) = 1 AS is_main
FROM (SELECT track_id, min(origin) AS song_id FROM reached GROUP BY track_id) JOIN {{dedup_tracks}} USING (track_id)
WINDOW song AS (PARTITION BY song_id)
