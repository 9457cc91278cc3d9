-- The tracks that have a popularity and an artist, whose name is trimmed.
SELECT * REPLACE (trim(artist_name, ' ') AS artist_name)
FROM {{dedup_tracks}}
WHERE popularity IS NOT NULL AND trim(artist_name, ' ') <> ''
