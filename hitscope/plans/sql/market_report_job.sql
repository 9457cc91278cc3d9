-- The exports take the place of the tracks table in every section.
WITH tracks AS {{csv_typed_load}}, cells AS (
    FROM (SELECT 'catalog_counts' AS section, row_number() OVER (ORDER BY raw_rows) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{catalog_counts}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'market_opportunity' AS section, row_number() OVER (ORDER BY place) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{market_opportunity}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'top_tracks_vs_genre' AS section, row_number() OVER (ORDER BY genre, rank_in_genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{top_tracks_vs_genre}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'popularity_percentiles' AS section, row_number() OVER (ORDER BY genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{popularity_percentiles}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'hit_feature_profile' AS section, row_number() OVER (ORDER BY genre, hit_status DESC) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{hit_feature_profile}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'hit_feature_difference' AS section, row_number() OVER (ORDER BY genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{hit_feature_difference}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'mood_popularity' AS section, row_number() OVER (ORDER BY genre, mood_order) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{mood_popularity}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (section, row_no))))
    UNION ALL
    FROM (SELECT 'best_mood' AS section, row_number() OVER (ORDER BY genre) AS row_no,
                 COLUMNS(*)::VARCHAR FROM {{best_mood}})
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
