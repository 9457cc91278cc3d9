WITH sounds AS (
    FROM {{track_sounds}} JOIN {{genre_percentiles}} USING (genre)
), profiles AS (
    SELECT genre, [avg(danceability), avg(energy), avg(loudness), avg(tempo), avg(duration_ms)] AS means
    FROM sounds
    WHERE popularity >= p90
    GROUP BY genre
), measured AS (
    SELECT *, [((sound[i] - means[i]) / nullif(means[i], 0)) ** 2 FOR i IN range(1, 6)] AS squares,
           sqrt(list_sum(squares)) AS audio_distance
    FROM sounds
    JOIN profiles USING (genre)
    WHERE popularity < p50
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY audio_distance, track_id NULLS FIRST))::INTEGER AS rank_in_genre,
       track_id, track_name, artist_name, popularity, audio_distance
FROM measured
WHERE list_count(squares) = 5
QUALIFY rank_in_genre <= 5
