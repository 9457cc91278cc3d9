SELECT count(*) AS raw_rows,
       (SELECT count(*) FROM {{dedup_tracks}}) AS unique_tracks,
       count(*) - (SELECT count(*) FROM {{dedup_tracks}}) AS removed_rows,
       count(*) - count(track_id) AS null_id_rows
FROM tracks
