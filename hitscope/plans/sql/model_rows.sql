SELECT genre, track_id, track_name, popularity::DOUBLE AS popularity, danceability, energy, loudness, tempo,
       speechiness, valence, duration_ms / 1000 AS duration_s, acousticness, liveness, instrumentalness,
       key, mode, time_signature
FROM tracks
WHERE genre IN ('Pop', 'Rap')
  AND isfinite(acousticness + danceability + duration_ms + energy + instrumentalness + liveness + loudness
               + speechiness + tempo + valence + popularity)
  AND trim(key, ' ') <> '' AND trim(mode, ' ') <> '' AND trim(time_signature, ' ') <> ''
