WITH header AS (
    SELECT regexp_extract_all(arg_min(line, file_name) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS names
    FROM track_csv_lines
    WHERE line_no = 1
), named AS (
    SELECT generate_subscripts(names, 1) AS column_no, unnest(names) AS raw FROM header
), cells AS (
    SELECT generate_subscripts(texts, 1) AS column_no,
           unnest(texts) AS field, unnest(integers) AS as_integer, unnest(doubles) AS as_double
    FROM {{csv_fields}}
)
SELECT column_no::INTEGER AS column_no,
       if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS column_name,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count(as_integer) THEN 'int'
           WHEN count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '[+-]?\d+')) THEN 'bigint'
           WHEN count(as_double) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(field) AS filled_rows
FROM named
LEFT JOIN cells USING (column_no)
GROUP BY column_no, raw
