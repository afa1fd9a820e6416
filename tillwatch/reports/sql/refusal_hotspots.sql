-- uses: sales
WITH outcomes AS (
    SELECT
        store_number,
        category,
        (NOT id_check_passed)::INT AS refused,
        avg(refused) OVER (PARTITION BY category) AS estate_rate
    FROM sales
    WHERE store_number IS NOT NULL AND category IS NOT NULL
        AND id_check_complete AND id_check_passed IS NOT NULL
),
rates AS (
    SELECT
        store_number, category, estate_rate,
        count(*) AS n, sum(refused)::BIGINT AS refusals, avg(refused) AS p, 1.96::DOUBLE AS z
    FROM outcomes
    GROUP BY ALL
)
SELECT
    store_number,
    category,
    n AS judged_checks,
    refusals,
    p AS refusal_rate,
    if(p = 0, 0, p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
        / (1 + z * z / n) AS rate_low,
    estate_rate,
    rate_low > estate_rate AS hotspot
FROM rates
