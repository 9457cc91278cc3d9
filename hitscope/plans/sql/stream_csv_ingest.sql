SELECT file_name, count(*) FILTER (reason IS NULL) AS loaded_rows, count(reason) AS quarantined_rows,
       coalesce(sum(integers[5]) FILTER (reason IS NULL), 0)::BIGINT AS popularity_sum
FROM {{csv_fields}}
LEFT JOIN {{csv_malformed_lines}} USING (file_name, line_no)
GROUP BY file_name
