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
accepted AS (SELECT * FROM records ANTI JOIN faults USING (dataset, line_id)),
history AS (
    SELECT
        texts[1] AS store_id,
        try_cast(texts[2] AS DATE) AS date,
        try_cast(texts[3] AS BIGINT) AS sales,
        try_cast(texts[4] AS BIGINT) AS customers,
        try_cast(texts[5] AS INTEGER) AS open,
        try_cast(texts[6] AS INTEGER) AS promo,
        texts[7] AS state_holiday,
        try_cast(texts[8] AS INTEGER) AS school_holiday
    FROM accepted
    WHERE dataset = 'history_lines'
),
horizon AS (
    SELECT
        texts[1] AS store_id,
        try_cast(texts[2] AS DATE) AS date,
        try_cast(texts[3] AS BIGINT) AS customers,
        try_cast(texts[4] AS INTEGER) AS open,
        try_cast(texts[5] AS INTEGER) AS promo,
        texts[6] AS state_holiday,
        try_cast(texts[7] AS INTEGER) AS school_holiday
    FROM accepted
    WHERE dataset = 'future_lines'
),
listed AS (
    SELECT
        texts[1] AS store_id,
        texts[2] AS store_type,
        texts[3] AS assortment,
        try_cast(texts[4] AS DOUBLE) AS competition_distance
    FROM accepted
    WHERE dataset = 'meta_lines'
),
cleaned AS (
    SELECT * REPLACE (
        coalesce(competition_distance, median(competition_distance) OVER ()) AS competition_distance
    )
    FROM listed
),
filled AS (
    SELECT * REPLACE (if(store_id = 'store_379' AND open IS NULL, 1, open) AS open) FROM horizon
),
panels AS (
    SELECT 'history' AS dataset, * FROM history
    UNION ALL BY NAME SELECT 'future' AS dataset, * FROM filled
)
SELECT p.*, m.* EXCLUDE (store_id)
FROM panels p LEFT JOIN cleaned m ON p.store_id IS NOT DISTINCT FROM m.store_id
