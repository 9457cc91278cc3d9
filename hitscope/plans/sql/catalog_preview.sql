SELECT (row_number() OVER (ORDER BY popularity DESC NULLS LAST, track_id NULLS FIRST))::INTEGER AS place,
       * REPLACE (
           popularity::DOUBLE AS popularity, round(acousticness, 4) AS acousticness,
           round(danceability, 4) AS danceability, duration_ms::DOUBLE AS duration_ms, round(energy, 4) AS energy,
           round(instrumentalness, 4) AS instrumentalness, round(liveness, 4) AS liveness,
           round(loudness, 4) AS loudness, round(speechiness, 4) AS speechiness, round(tempo, 4) AS tempo,
           round(valence, 4) AS valence
       )
FROM {{dedup_tracks}}
QUALIFY place <= 20
