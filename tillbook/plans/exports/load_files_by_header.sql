WITH lines AS (
    SELECT 'history_lines' AS dataset, * FROM history_lines
    UNION ALL SELECT 'future_lines', * FROM future_lines
    UNION ALL SELECT 'meta_lines', * FROM meta_lines
),
layouts(dataset, names) AS (
    VALUES
        ('history_lines', string_split(
            'store_id,date,sales,customers,open,promo,state_holiday,school_holiday', ',')),
        ('future_lines', string_split(
            'store_id,date,customers,open,promo,state_holiday,school_holiday', ',')),
        ('meta_lines', string_split('store_id,store_type,assortment,competition_distance', ','))
),
split AS (
    SELECT *, CASE
        WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        )
    END AS fields
    FROM lines
),
headers AS (
    SELECT dataset, file_name, fields AS heading FROM split
    WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_id) = 1
),
cells AS (
    SELECT dataset, line_id, name, fields[list_position(heading, name)] AS field, if(
        field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
        NULL, field) AS text
    FROM (
        SELECT *, unnest(names) AS name
        FROM split JOIN headers USING (dataset, file_name) JOIN layouts USING (dataset)
        WHERE line_no > 1 AND line <> '' AND list_has_all(heading, names)
            AND len(fields) <= len(heading)
    )
),
accepted AS (
    SELECT dataset, line_id, map_from_entries(list((name, text))) AS texts
    FROM cells
    GROUP BY ALL
    HAVING bool_and(text IS NULL OR CASE
        WHEN name = 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
        WHEN name IN ('sales', 'customers') THEN regexp_full_match(text, '-?[0-9]+(\.0+)?')
            AND try_cast(split_part(text, '.', 1) AS BIGINT) IS NOT NULL
        WHEN name IN ('open', 'promo', 'school_holiday')
            THEN regexp_full_match(text, '-?[0-9]+(\.0+)?')
            AND try_cast(split_part(text, '.', 1) AS INTEGER) IS NOT NULL
        WHEN name = 'competition_distance' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
        ELSE true
    END)
)
SELECT dataset, line_id, texts['store_id'] AS store_id, texts['date']::DATE AS date,
    split_part(texts['sales'], '.', 1)::BIGINT AS sales,
    split_part(texts['customers'], '.', 1)::BIGINT AS customers,
    split_part(texts['open'], '.', 1)::INTEGER AS open,
    split_part(texts['promo'], '.', 1)::INTEGER AS promo,
    texts['state_holiday'] AS state_holiday,
    split_part(texts['school_holiday'], '.', 1)::INTEGER AS school_holiday,
    texts['store_type'] AS store_type, texts['assortment'] AS assortment,
    texts['competition_distance']::DOUBLE AS competition_distance
FROM accepted
