-- uses: cashier_sales
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (id_check_complete) OVER (cashier ORDER BY transaction_datetime)
            AS checks_so_far,
        count(*) FILTER (id_check_complete) OVER cashier AS all_checks
    FROM cashier_sales
    WHERE transaction_datetime IS NOT NULL
    WINDOW cashier AS (PARTITION BY store_number, user_id)
)
SELECT
    store_number,
    user_id,
    count(*) AS run_length,
    min(transaction_datetime) AS run_start,
    max(transaction_datetime) AS run_end,
    checks_so_far = all_checks AS still_open
FROM numbered
WHERE NOT id_check_complete
GROUP BY store_number, user_id, checks_so_far, all_checks
QUALIFY row_number() OVER (
    PARTITION BY store_number, user_id ORDER BY run_length DESC, run_start
) = 1
