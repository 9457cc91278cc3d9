WITH profiles AS (
    SELECT genre, [avg(danceability), avg(energy), avg(loudness), avg(tempo), avg(duration_ms)] AS means
    FROM {{dedup_tracks}}
    JOIN hit_thresholds USING (genre)
    WHERE popularity >= hit_min
    GROUP BY genre
), offers AS (
    SELECT candidate_id, genre, [danceability, energy, loudness, tempo, duration_ms] AS sound,
           (SELECT list(profiles) FROM profiles WHERE list_count(means) = 5 AND 0 NOT IN means) AS usable
    FROM candidate_tracks
    WHERE isfinite(danceability + energy + loudness + tempo + duration_ms)
), measured AS (
    SELECT candidate_id, genre,
           list_sort([{
               distance: sqrt(list_sum([((sound[i] - p.means[i]) / p.means[i]) ** 2 FOR i IN range(1, 6)])),
               profile: p.genre
           } FOR p IN usable]) AS fits
    FROM offers
)
SELECT candidate_id, genre, [fit.distance FOR fit IN fits IF fit.profile = genre][1] AS own_distance,
       fits[1].profile AS best_genre, fits[1].distance AS best_distance
FROM measured
