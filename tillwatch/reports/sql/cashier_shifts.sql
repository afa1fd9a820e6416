-- uses: cashier_sales
WITH timed AS (
    SELECT
        *,
        transaction_datetime - INTERVAL 3 HOUR > lag(transaction_datetime)
            OVER (PARTITION BY store_number, user_id ORDER BY transaction_datetime) AS after_break
    FROM cashier_sales
    WHERE transaction_datetime IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_break)
            OVER (PARTITION BY store_number, user_id ORDER BY transaction_datetime) AS shift
    FROM timed
)
SELECT
    store_number,
    user_id,
    min(transaction_datetime) AS shift_start,
    max(transaction_datetime) AS shift_end,
    count(*) AS transactions,
    count(*) FILTER (id_check_complete) AS checks,
    avg(id_check_complete::INT) AS check_rate
FROM numbered
GROUP BY store_number, user_id, shift
