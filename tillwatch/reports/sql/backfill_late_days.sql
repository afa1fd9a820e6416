-- uses: sales, latest_trading_date
SELECT
    transaction_date,
    store_number,
    count(*) AS transactions,
    count(*) FILTER (id_check_complete) AS checks,
    count(*) FILTER (received_at >= today - 7) AS added_transactions,
    sum(added_transactions) OVER (PARTITION BY transaction_date) > 0 AS rewritten
FROM sales, latest_trading_date
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, store_number
