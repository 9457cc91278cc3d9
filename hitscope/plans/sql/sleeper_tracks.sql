WITH sounds AS {{track_sounds}}, profiles AS (
    SELECT genre, [avg(danceability), avg(energy), avg(loudness), avg(tempo), avg(duration_ms)] AS means
    FROM sounds
    WHERE genre = 'R&B' AND popularity >= 54
    GROUP BY genre
), measured AS (
    SELECT *, [((sound[i] - means[i]) / nullif(means[i], 0)) ** 2 FOR i IN range(1, 6)] AS squares,
           sqrt(list_sum(squares)) AS distance
    FROM sounds
    JOIN profiles USING (genre)
    WHERE popularity < 49
)
SELECT (row_number() OVER (ORDER BY distance, track_id NULLS FIRST))::INTEGER AS place,
       track_id, track_name, artist_name, popularity, round(distance, 4) AS audio_distance
FROM measured
WHERE list_count(squares) = 5
QUALIFY place <= 5
