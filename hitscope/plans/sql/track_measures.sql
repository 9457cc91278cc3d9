-- One row per track and audio measure.
SELECT genre, popularity, feature, value
FROM (SELECT * REPLACE (duration_ms::DOUBLE AS duration_ms) FROM {{dedup_tracks}})
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    acousticness, danceability, duration_ms, energy, instrumentalness, liveness, loudness, speechiness, tempo, valence
))
