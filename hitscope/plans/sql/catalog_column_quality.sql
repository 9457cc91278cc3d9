WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tracks) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(*) FILTER (column_type = 'DOUBLE' AND NOT isfinite(try_cast(value AS DOUBLE))) AS non_finite_count,
       count(value) - blank_count - non_finite_count AS usable_count
FROM (DESCRIBE tracks)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
