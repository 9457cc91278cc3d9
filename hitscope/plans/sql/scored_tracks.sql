-- The tracks that have a popularity and a genre that is not blank.
SELECT * FROM {{dedup_tracks}} WHERE popularity IS NOT NULL AND trim(genre, ' ') <> ''
