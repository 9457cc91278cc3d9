-- The Pop and Rap tracks with the label's standing cut-offs.
SELECT *, popularity >= hit_min AS hit
FROM {{dedup_tracks}}
JOIN (VALUES ('Pop', 72, 77), ('Rap', 63, 73)) AS cutoffs (genre, near_hit_min, hit_min) USING (genre)
