-- uses: sales, shops, latest_trading_date
WITH numbers AS (
    SELECT store_number, bool_or(listed) AS listed
    FROM (
        SELECT store_number, true AS listed FROM shops
        UNION
        SELECT store_number, false FROM sales
    )
    WHERE store_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_number,
    listed,
    today,
    max(transaction_date) AS last_date,
    today - max(transaction_date) AS days_behind,
    count(received_at) AS transactions,
    count(*) FILTER (received_at > transaction_datetime + INTERVAL 48 HOUR) AS late_transactions
FROM latest_trading_date, numbers
LEFT JOIN sales USING (store_number)
GROUP BY store_number, listed, today
