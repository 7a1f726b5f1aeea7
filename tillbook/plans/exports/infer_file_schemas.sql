WITH lines AS (
    SELECT 'history_lines' AS dataset, * FROM history_lines
    UNION ALL SELECT 'future_lines', * FROM future_lines
    UNION ALL SELECT 'meta_lines', * FROM meta_lines
),
split AS (
    SELECT *, CASE
        WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        )
    END AS fields
    FROM lines
    WHERE line <> ''
),
first_lines AS (
    SELECT dataset, min(line_id) AS line_id FROM lines WHERE line_no = 1 GROUP BY dataset, file_name
),
headers AS (
    SELECT dataset, file_name, len(fields) AS width,
        generate_subscripts(fields, 1)::INTEGER AS ordinal, unnest(fields) AS column_name
    FROM split JOIN first_lines USING (dataset, line_id)
),
cells AS (
    SELECT h.*, s.line_id, s.fields[h.ordinal] AS text,
        text IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') AS missing
    FROM headers h
    LEFT JOIN split s ON s.dataset = h.dataset AND s.file_name = h.file_name
        AND s.line_no > 1 AND len(s.fields) = h.width
)
SELECT dataset, file_name, ordinal, column_name,
    CASE
        WHEN count(line_id) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(missing OR regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_id) AS n_records,
    count(*) FILTER (missing) AS n_missing
FROM cells
GROUP BY dataset, file_name, ordinal, column_name
