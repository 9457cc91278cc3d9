-- The unrounded mean sound of the hits and the other scored tracks of Pop and Rap.
SELECT genre, hit, avg(COLUMNS(['acousticness', 'danceability', 'duration_ms', 'energy', 'instrumentalness',
                                'liveness', 'loudness', 'speechiness', 'tempo', 'valence']))
FROM {{judged_tracks}}
WHERE popularity IS NOT NULL
GROUP BY genre, hit
