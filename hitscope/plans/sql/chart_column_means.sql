WITH means AS (
    SELECT name AS column_name, count(value) AS value_count, avg(value) AS mean_value
    FROM (SELECT column_name AS name FROM (DESCRIBE tracks) WHERE column_type <> 'VARCHAR')
    LEFT JOIN (
        SELECT name, nullif(value, 'NaN') AS value
        FROM {{dedup_tracks}} UNPIVOT (value FOR name IN (
            popularity, acousticness, danceability, duration_ms, energy, instrumentalness, liveness, loudness,
            speechiness, tempo, valence
        ))
    ) USING (name)
    GROUP BY name
)
SELECT column_name, (row_number() OVER (ORDER BY mean_value NULLS LAST, column_name))::INTEGER AS place,
       value_count, mean_value
FROM means
