WITH stored AS {{dedup_tracks}}, readings AS {{newest_readings}}
SELECT *, NULL::TIMESTAMP AS fetched_at, 'kept' AS outcome
FROM stored ANTI JOIN readings USING (track_id)
UNION ALL BY NAME
SELECT * EXCLUDE (refresh_id, received_at),
       if(track_id IN (SELECT track_id FROM stored), 'updated', 'inserted') AS outcome
FROM readings
