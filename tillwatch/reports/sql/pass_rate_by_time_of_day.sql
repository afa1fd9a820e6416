-- uses: test_purchases_processed
SELECT
    store_number,
    time_of_day_band,
    count(*) AS test_purchases,
    count(*) FILTER (test_purchase_pass) / count(*) AS pass_rate
FROM test_purchases_processed
GROUP BY ALL
