-- The inner rounding removes floating-point noise, so that true halves go away from zero.
WITH means AS {{hit_means}}
SELECT genre,
       round(round((hits.acousticness - rest.acousticness) * 1e4, 7)) / 1e4 AS diff_acousticness,
       round(round((hits.danceability - rest.danceability) * 1e4, 7)) / 1e4 AS diff_danceability,
       round(round((hits.duration_ms - rest.duration_ms) * 1e2, 7)) / 1e2 AS diff_duration_ms,
       round(round((hits.energy - rest.energy) * 1e4, 7)) / 1e4 AS diff_energy,
       round(round((hits.instrumentalness - rest.instrumentalness) * 1e6, 7)) / 1e6 AS diff_instrumentalness,
       round(round((hits.liveness - rest.liveness) * 1e4, 7)) / 1e4 AS diff_liveness,
       round(round((hits.loudness - rest.loudness) * 1e2, 7)) / 1e2 AS diff_loudness,
       round(round((hits.speechiness - rest.speechiness) * 1e6, 7)) / 1e6 AS diff_speechiness,
       round(round((hits.tempo - rest.tempo) * 1e2, 7)) / 1e2 AS diff_tempo,
       round(round((hits.valence - rest.valence) * 1e4, 7)) / 1e4 AS diff_valence
FROM (FROM means WHERE hit) AS hits
FULL JOIN (FROM means WHERE NOT hit) AS rest USING (genre)
