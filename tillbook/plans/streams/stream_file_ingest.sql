WITH lines AS (SELECT 'history_lines' AS dataset, * FROM history_lines),
layouts(dataset, names) AS (
    VALUES
        ('history_lines', string_split(
            'store_id,date,sales,customers,open,promo,state_holiday,school_holiday', ','))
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
records AS (
    SELECT *, list_transform(
        fields, lambda field: if(field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, field)
    ) AS texts
    FROM split JOIN layouts USING (dataset)
    WHERE line_no > 1
),
cells AS (
    SELECT dataset, line_id, generate_subscripts(names, 1) AS place, unnest(names) AS name,
        unnest(texts) AS text
    FROM records
    WHERE len(texts) = len(names)
),
faults AS (
    SELECT dataset, line_id, 'shape' AS reason, NULL AS column_name
    FROM records
    WHERE len(texts) IS DISTINCT FROM len(names)
    UNION ALL
    SELECT dataset, line_id, if(arg_min(name, place) = 'date', 'date', 'number'),
        arg_min(name, place)
    FROM cells
    WHERE text IS NOT NULL AND NOT CASE
        WHEN name = 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
        WHEN name IN ('sales', 'customers') THEN regexp_full_match(text, '-?[0-9]+(\.0+)?')
            AND try_cast(split_part(text, '.', 1) AS BIGINT) IS NOT NULL
        WHEN name IN ('open', 'promo', 'school_holiday')
            THEN regexp_full_match(text, '-?[0-9]+(\.0+)?')
            AND try_cast(split_part(text, '.', 1) AS INTEGER) IS NOT NULL
        WHEN name = 'competition_distance' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
        ELSE true
    END
    GROUP BY dataset, line_id
),
accepted AS (SELECT * FROM records ANTI JOIN faults USING (dataset, line_id))
SELECT lines.file_name,
    count(*) - count(accepted.line_id) - count(faults.line_id) AS n_skipped,
    count(accepted.line_id) AS n_accepted,
    count(faults.line_id) AS n_rejected,
    coalesce(sum(try_cast(texts[3] AS BIGINT)), 0)::BIGINT AS sales
FROM lines
LEFT JOIN accepted ON accepted.line_id = lines.line_id
LEFT JOIN faults ON faults.line_id = lines.line_id
GROUP BY ALL
