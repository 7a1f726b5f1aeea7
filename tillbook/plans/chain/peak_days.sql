WITH totals AS (
    SELECT date, coalesce(sum(sales), 0)::BIGINT AS sales,
        count(*) FILTER (promo = 1) / count(*) AS promo_share,
        count(*) FILTER (state_holiday IN ('a', 'b', 'c')) / count(*) AS state_holiday_share,
        count(*) FILTER (school_holiday = 1) / count(*) AS school_holiday_share
    FROM store_days
    GROUP BY ALL
),
baselines AS (
    SELECT t.date, avg(earlier.sales) AS baseline
    FROM totals t JOIN totals earlier ON t.date - earlier.date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT row_number() OVER (ORDER BY sales - baseline DESC, date)::INTEGER AS ordinal,
    date, sales, baseline, promo_share, state_holiday_share, school_holiday_share
FROM totals JOIN baselines USING (date)
QUALIFY ordinal <= 20
