SELECT attribute,
       (row_number() OVER (PARTITION BY attribute ORDER BY row_count DESC, label) - 1)::INTEGER AS label_index,
       label, row_count
FROM (
    SELECT attribute, label, count(*) AS row_count
    FROM {{model_rows}} UNPIVOT (label FOR attribute IN (key, mode, time_signature))
    GROUP BY attribute, label
    UNION ALL
    SELECT unnest(['key', 'mode', 'time_signature']), NULL, 0
)
