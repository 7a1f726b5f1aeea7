WITH planned AS (SELECT * FROM future_days WHERE store_id IS NOT NULL AND date IS NOT NULL)
SELECT p.store_id, p.date, count(h.sales) AS n_comparable,
    if(p.open = 0, 0, quantile_cont(h.sales, 0.1)) AS low,
    if(p.open = 0, 0, quantile_cont(h.sales, 0.5)) AS middle,
    if(p.open = 0, 0, quantile_cont(h.sales, 0.9)) AS high
FROM (SELECT *, row_number() OVER () AS row_no FROM planned) p
LEFT JOIN (FROM store_days WHERE open = 1) h
    ON h.store_id = p.store_id AND h.promo = p.promo AND isodow(h.date) = isodow(p.date)
    AND h.date < p.date AND h.date >= p.date - 364
GROUP BY row_no, p.store_id, p.date, p.open
