-- One row per track id: the least, comparing the other columns in table order.
SELECT *
FROM tracks
QUALIFY row_number() OVER (
    PARTITION BY track_id
    ORDER BY genre NULLS FIRST, artist_name NULLS FIRST, track_name NULLS FIRST, popularity NULLS FIRST,
             acousticness NULLS FIRST, danceability NULLS FIRST, duration_ms NULLS FIRST, energy NULLS FIRST,
             instrumentalness NULLS FIRST, key NULLS FIRST, liveness NULLS FIRST, loudness NULLS FIRST,
             mode NULLS FIRST, speechiness NULLS FIRST, tempo NULLS FIRST, time_signature NULLS FIRST,
             valence NULLS FIRST
) = 1
