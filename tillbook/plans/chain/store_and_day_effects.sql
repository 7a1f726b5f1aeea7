-- Odd steps hold the store levels and even steps the date factors.
WITH RECURSIVE used AS (
    SELECT store_id, date::VARCHAR AS day, sales
    FROM store_days
    WHERE open = 1 AND sales > 0 AND store_id IS NOT NULL AND date IS NOT NULL
),
links(kind, label, other, sales) AS (
    SELECT 'store', store_id, day, sales FROM used
    UNION ALL SELECT 'date', day, store_id, sales FROM used
),
steps(step, kind, label, n_rows, effect) AS (
    SELECT 0, 'date', day, count(*), 1::DOUBLE FROM used GROUP BY day
    UNION ALL
    SELECT s.step + 1, l.kind, l.label, count(*), sum(l.sales) / sum(s.effect)
    FROM steps s JOIN links l ON l.other = s.label AND l.kind <> s.kind
    WHERE s.step < 20
    GROUP BY s.step, l.kind, l.label
)
SELECT kind, label, n_rows, effect FROM steps WHERE step >= 19
