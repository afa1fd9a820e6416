-- uses: test_purchases_processed
SELECT
    store_number,
    day_of_week_num,
    day_of_week,
    count(*) AS test_purchases,
    count(*) FILTER (test_purchase_pass) / count(*) AS pass_rate
FROM test_purchases_processed
GROUP BY ALL
