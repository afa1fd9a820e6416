-- uses: sales
WITH days AS (
    SELECT DISTINCT store_number, transaction_date AS day
    FROM sales
    WHERE store_number IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT
    store_number,
    day + 1 AS gap_start,
    next_day - 1 AS gap_end,
    next_day - day - 1 AS missing_days
FROM (SELECT *, lead(day) OVER (PARTITION BY store_number ORDER BY day) AS next_day FROM days)
WHERE missing_days >= 3
