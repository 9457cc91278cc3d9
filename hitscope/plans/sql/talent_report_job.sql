-- The exports take the place of the tracks table in every section.
WITH tracks AS {{csv_typed_load}}, cells AS (
    FROM (SELECT 'emerging_artists' AS section, row_number() OVER (ORDER BY genre, rank_in_genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{emerging_artists}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'near_hit_profile' AS section, row_number() OVER (ORDER BY genre, hit_status) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{near_hit_profile}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'near_hit_difference' AS section, row_number() OVER (ORDER BY genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{near_hit_difference}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'single_genre_percentiles' AS section, row_number() OVER (ORDER BY genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{single_genre_percentiles}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'sleeper_tracks' AS section, row_number() OVER (ORDER BY place) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{sleeper_tracks}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'hit_rate_by_key' AS section, row_number() OVER (ORDER BY genre, rank_in_genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{hit_rate_by_key}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'hit_rate_by_time_signature' AS section, row_number() OVER (ORDER BY genre, rank_in_genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{hit_rate_by_time_signature}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
), kinds AS (
    SELECT *,
           CASE WHEN column_name IN ('p50', 'p75', 'p90') THEN 'estimate'
                WHEN column_name IN ('genre', 'artist_name', 'track_name', 'track_id', 'key', 'time_signature',
                                     'hit_status', 'mood') THEN 'text'
                ELSE 'number' END AS kind
    FROM cells
)
SELECT section, row_no::INTEGER AS row_no, column_name, if(kind = 'text', cell, NULL) AS text_value,
       if(kind = 'number', cell, NULL)::DOUBLE AS number_value, if(kind = 'estimate', cell, NULL)::DOUBLE AS estimate
FROM kinds
