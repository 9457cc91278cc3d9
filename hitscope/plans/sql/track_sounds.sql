-- The scored tracks with the five measures by which their sound is compared, as a list.
SELECT *, [danceability, energy, loudness, tempo, duration_ms] AS sound FROM {{scored_tracks}}
