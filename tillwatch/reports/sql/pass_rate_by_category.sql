-- uses: audits
SELECT
    store_number,
    category,
    count(*) AS test_purchases,
    count(*) FILTER (test_purchase_pass) / count(*) AS pass_rate
FROM audits
GROUP BY ALL
