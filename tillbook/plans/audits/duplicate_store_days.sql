SELECT 'store_days' AS dataset, store_id, date, count(*) AS n_rows,
    count(DISTINCT (sales, customers, open, promo, state_holiday, school_holiday)) AS n_versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [sales]) > 1 THEN 'sales' END,
        CASE WHEN count(DISTINCT [customers]) > 1 THEN 'customers' END,
        CASE WHEN count(DISTINCT [open]) > 1 THEN 'open' END,
        CASE WHEN count(DISTINCT [promo]) > 1 THEN 'promo' END,
        CASE WHEN count(DISTINCT [state_holiday]) > 1 THEN 'state_holiday' END,
        CASE WHEN count(DISTINCT [school_holiday]) > 1 THEN 'school_holiday' END
    ) AS differing
FROM store_days
GROUP BY store_id, date
HAVING count(*) > 1
UNION ALL
SELECT 'future_days' AS dataset, store_id, date, count(*) AS n_rows,
    count(DISTINCT (customers, open, promo, state_holiday, school_holiday)) AS n_versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customers]) > 1 THEN 'customers' END,
        CASE WHEN count(DISTINCT [open]) > 1 THEN 'open' END,
        CASE WHEN count(DISTINCT [promo]) > 1 THEN 'promo' END,
        CASE WHEN count(DISTINCT [state_holiday]) > 1 THEN 'state_holiday' END,
        CASE WHEN count(DISTINCT [school_holiday]) > 1 THEN 'school_holiday' END
    ) AS differing
FROM future_days
GROUP BY store_id, date
HAVING count(*) > 1
