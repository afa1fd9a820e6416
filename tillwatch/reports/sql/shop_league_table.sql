-- uses: audits, shop_directory
WITH results AS (
    SELECT
        store_number, shop_name, region,
        count(*) AS n,
        count(*) FILTER (test_purchase_pass) / n AS p
    FROM audits
    JOIN shop_directory USING (store_number)
    GROUP BY store_number, shop_name, region
)
SELECT
    store_number, shop_name, region,
    n AS test_purchases,
    p AS pass_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS rate_low,
    (p + z * z / (2 * n) + margin) / (1 + z * z / n) AS rate_high,
    rank() OVER (ORDER BY p DESC) AS estate_rank,
    rank() OVER (PARTITION BY region ORDER BY p DESC) AS region_rank
FROM (
    SELECT *, 1.96::DOUBLE AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM results
)
