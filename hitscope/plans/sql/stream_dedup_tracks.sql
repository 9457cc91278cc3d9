SELECT kept.track_id, genre, artist_name, track_name, popularity, listing_count
FROM {{dedup_tracks}} AS kept
JOIN (SELECT track_id, count(*) AS listing_count FROM tracks GROUP BY track_id) AS listed
    ON kept.track_id IS NOT DISTINCT FROM listed.track_id
