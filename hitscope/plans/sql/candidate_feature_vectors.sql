SELECT candidate_id, len(raw_features)::INTEGER AS feature_count, raw_features
FROM (
    SELECT candidate_id,
           [danceability, energy, loudness, tempo, speechiness, valence, duration_ms / 1000, acousticness, liveness,
            instrumentalness] || key_ohe || mode_ohe || ts_ohe AS raw_features
    FROM candidate_tracks
    JOIN {{candidate_one_hot}} USING (candidate_id)
)
WHERE len([value FOR value IN raw_features IF value IS NULL OR isnan(value)]) = 0
