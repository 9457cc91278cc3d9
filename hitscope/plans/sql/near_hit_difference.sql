-- The inner rounding removes floating-point noise, so that true halves go away from zero.
WITH means AS {{near_hit_means}}
SELECT genre,
       round(round((hits.duration_ms - almost.duration_ms) * 1e2, 7)) / 1e2 AS diff_duration_ms,
       round(round((hits.danceability - almost.danceability) * 1e4, 7)) / 1e4 AS diff_danceability,
       round(round((hits.energy - almost.energy) * 1e4, 7)) / 1e4 AS diff_energy,
       round(round((hits.loudness - almost.loudness) * 1e2, 7)) / 1e2 AS diff_loudness,
       round(round((hits.tempo - almost.tempo) * 1e2, 7)) / 1e2 AS diff_tempo,
       round(round((hits.valence - almost.valence) * 1e4, 7)) / 1e4 AS diff_valence,
       round(round((hits.speechiness - almost.speechiness) * 1e6, 7)) / 1e6 AS diff_speechiness
FROM (FROM means WHERE hit) AS hits
FULL JOIN (FROM means WHERE NOT hit) AS almost USING (genre)
