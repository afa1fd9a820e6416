-- uses: cashier_sales
SELECT DISTINCT
    store_number,
    user_id,
    transaction_date,
    count(*) OVER (PARTITION BY store_number, user_id, transaction_date) AS day_transactions,
    count(*) OVER four_weeks AS trailing_transactions,
    avg(id_check_complete::INT) OVER four_weeks AS trailing_check_rate,
    avg(id_check_complete::INT) OVER to_date AS check_rate_to_date
FROM cashier_sales
WHERE transaction_date IS NOT NULL
WINDOW
    to_date AS (PARTITION BY store_number, user_id ORDER BY transaction_date),
    four_weeks AS (to_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
