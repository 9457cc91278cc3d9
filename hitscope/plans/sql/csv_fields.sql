-- Each data line with its fields as text, and as integers and doubles where they can be read as such.
SELECT *,
       [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts,
       [if(regexp_full_match(field, '[+-]?\d+'), try_cast(field AS INTEGER), NULL) FOR field IN texts] AS integers,
       [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field AS DOUBLE), NULL)
        FOR field IN texts] AS doubles
FROM track_csv_lines
WHERE line_no <> 1 AND trim(line, ' ') <> ''
