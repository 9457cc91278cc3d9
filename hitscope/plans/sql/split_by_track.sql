SELECT genre, track_id, popularity::INTEGER AS popularity,
       ('0x' || md5(track_id)[1:7])::INTEGER % 100 AS split_bucket, if(split_bucket >= 80, 'test', 'train') AS side
FROM {{model_rows}}
