SELECT texts[1] AS genre, texts[2] AS artist_name, texts[3] AS track_name, texts[4] AS track_id,
       integers[5] AS popularity, doubles[6] AS acousticness, doubles[7] AS danceability, integers[8] AS duration_ms,
       doubles[9] AS energy, doubles[10] AS instrumentalness, texts[11] AS key, doubles[12] AS liveness,
       doubles[13] AS loudness, texts[14] AS mode, doubles[15] AS speechiness, doubles[16] AS tempo,
       texts[17] AS time_signature, doubles[18] AS valence
FROM {{csv_fields}}
