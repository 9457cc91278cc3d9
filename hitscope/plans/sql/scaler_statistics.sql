WITH sample AS {{model_rows}}, features AS (
    SELECT 0 AS block,
           list_position(['danceability', 'energy', 'loudness', 'tempo', 'speechiness', 'valence', 'duration_s',
                          'acousticness', 'liveness', 'instrumentalness'], feature) AS number,
           feature, value
    FROM sample UNPIVOT (value FOR feature IN (
        danceability, energy, loudness, tempo, speechiness, valence, duration_s, acousticness, liveness,
        instrumentalness
    ))
    UNION ALL
    SELECT list_position(['key', 'mode', 'time_signature'], attribute), label_index,
           replace(attribute, 'time_signature', 'ts') || '_' || label, (own = label)::DOUBLE
    FROM (FROM sample UNPIVOT (own FOR attribute IN (key, mode, time_signature)))
    JOIN {{category_index}} USING (attribute)
    WHERE label IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY block, number) - 1)::INTEGER AS slot, feature,
       avg(value) AS feature_mean, coalesce(stddev_samp(value), 0) AS feature_stddev
FROM features
GROUP BY block, number, feature
