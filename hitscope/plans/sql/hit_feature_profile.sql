-- The inner rounding removes floating-point noise, so that true halves go away from zero.
SELECT genre, if(hit, 'Hit', 'Non-Hit') AS hit_status,
       round(round(acousticness * 1e4, 7)) / 1e4 AS acousticness,
       round(round(danceability * 1e4, 7)) / 1e4 AS danceability,
       round(round(duration_ms * 1e2, 7)) / 1e2 AS duration_ms,
       round(round(energy * 1e4, 7)) / 1e4 AS energy,
       round(round(instrumentalness * 1e6, 7)) / 1e6 AS instrumentalness,
       round(round(liveness * 1e4, 7)) / 1e4 AS liveness,
       round(round(loudness * 1e2, 7)) / 1e2 AS loudness,
       round(round(speechiness * 1e6, 7)) / 1e6 AS speechiness,
       round(round(tempo * 1e2, 7)) / 1e2 AS tempo,
       round(round(valence * 1e4, 7)) / 1e4 AS valence
FROM {{hit_means}}
