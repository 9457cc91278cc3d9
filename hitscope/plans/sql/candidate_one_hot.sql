WITH known AS (
    SELECT attribute, list(label ORDER BY label_index) AS slots FROM {{category_index}} GROUP BY attribute
), encoded AS (
    SELECT candidate_id, attribute, (coalesce(list_position(slots, label), len(slots)) - 1)::INTEGER AS number,
           [(slot = number)::DOUBLE FOR slot IN range(len(slots))] AS block
    FROM (FROM candidate_tracks UNPIVOT INCLUDE NULLS (label FOR attribute IN (key, mode, time_signature)))
    JOIN known USING (attribute)
)
SELECT candidate_id, k.number AS key_idx, m.number AS mode_idx, t.number AS ts_idx,
       k.block AS key_ohe, m.block AS mode_ohe, t.block AS ts_ohe
FROM (FROM encoded WHERE attribute = 'key') AS k
JOIN (FROM encoded WHERE attribute = 'mode') AS m USING (candidate_id)
JOIN (FROM encoded WHERE attribute = 'time_signature') AS t USING (candidate_id)
