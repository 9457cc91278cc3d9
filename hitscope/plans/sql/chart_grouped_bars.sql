WITH largest AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, genre))::INTEGER AS place, genre
    FROM {{dedup_tracks}}
    WHERE trim(genre, ' ') <> ''
    GROUP BY genre
    QUALIFY place <= 12
)
SELECT place, genre, feature AS series, avg(value) AS bar_value
FROM {{track_measures}}
JOIN largest USING (genre)
WHERE feature IN ('acousticness', 'danceability', 'energy', 'liveness', 'speechiness', 'valence')
GROUP BY ALL
