WITH variety AS (
    -- Inside a list, null counts as a value.
    SELECT track_id, count(*) AS row_count, count(DISTINCT genre) AS genre_count,
           min(popularity) AS min_popularity, max(popularity) AS max_popularity,
           count(DISTINCT [COLUMNS(* EXCLUDE (track_id, genre))]) > 1
    FROM tracks
    WHERE track_id IS NOT NULL
    GROUP BY track_id
)
SELECT track_id, row_count, genre_count, min_popularity, max_popularity,
       concat_ws(',',
           if(artist_name, 'artist_name', NULL), if(track_name, 'track_name', NULL),
           if(popularity, 'popularity', NULL), if(acousticness, 'acousticness', NULL),
           if(danceability, 'danceability', NULL), if(duration_ms, 'duration_ms', NULL), if(energy, 'energy', NULL),
           if(instrumentalness, 'instrumentalness', NULL), if(key, 'key', NULL), if(liveness, 'liveness', NULL),
           if(loudness, 'loudness', NULL), if(mode, 'mode', NULL), if(speechiness, 'speechiness', NULL),
           if(tempo, 'tempo', NULL), if(time_signature, 'time_signature', NULL), if(valence, 'valence', NULL)
       ) AS differing_columns
FROM variety
WHERE differing_columns <> ''
