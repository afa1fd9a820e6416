-- uses: sales, audits, shops
SELECT
    store_number,
    count(*) FILTER (is_sale) AS transactions,
    count(*) FILTER (NOT is_sale) AS test_purchases,
    count(DISTINCT user_id) AS users,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM (
    SELECT store_number, user_id, transaction_date, true AS is_sale FROM sales
    UNION ALL
    SELECT store_number, NULL, NULL, false FROM audits
)
ANTI JOIN shops USING (store_number)
GROUP BY ALL
