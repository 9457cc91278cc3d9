-- The inner rounding removes floating-point noise, so that true halves go away from zero.
SELECT genre, if(hit, 'Real Hit', 'Almost Hit') AS hit_status, track_count,
       round(round(duration_ms * 1e2, 7)) / 1e2 AS duration_ms,
       round(round(danceability * 1e4, 7)) / 1e4 AS danceability,
       round(round(energy * 1e4, 7)) / 1e4 AS energy,
       round(round(loudness * 1e2, 7)) / 1e2 AS loudness,
       round(round(tempo * 1e2, 7)) / 1e2 AS tempo,
       round(round(valence * 1e4, 7)) / 1e4 AS valence,
       round(round(speechiness * 1e6, 7)) / 1e6 AS speechiness
FROM {{near_hit_means}}
