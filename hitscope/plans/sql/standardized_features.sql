WITH numbered AS (
    SELECT row_number() OVER () AS row_no, * FROM {{model_rows}}
), scores AS (
    SELECT row_no, genre, track_id, popularity::INTEGER AS popularity, 'z_' || feature AS name,
           coalesce((value - avg(value) OVER measure) / nullif(stddev_samp(value) OVER measure, 0), 0) AS score
    FROM numbered UNPIVOT (value FOR feature IN (
        danceability, energy, loudness, tempo, speechiness, valence, duration_s, acousticness, liveness,
        instrumentalness
    ))
    WINDOW measure AS (PARTITION BY feature)
)
SELECT * EXCLUDE (row_no)
FROM scores PIVOT (first(score) FOR name IN (
    'z_danceability', 'z_energy', 'z_loudness', 'z_tempo', 'z_speechiness', 'z_valence', 'z_duration_s',
    'z_acousticness', 'z_liveness', 'z_instrumentalness'
))
