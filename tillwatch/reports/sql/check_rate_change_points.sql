-- uses: cashier_sales
WITH used AS (
    SELECT store_number, user_id, transaction_date AS day, id_check_complete AS checked
    FROM cashier_sales
    WHERE transaction_date IS NOT NULL AND id_check_complete IS NOT NULL
),
splits AS (
    SELECT
        store_number, user_id, change_date,
        count(*) FILTER (day < change_date) AS transactions_before,
        count(*) FILTER (day >= change_date) AS transactions_after,
        count(*) FILTER (day < change_date AND checked) AS checks_before,
        count(*) FILTER (day >= change_date AND checked) AS checks_after
    FROM (SELECT DISTINCT store_number, user_id, day AS change_date FROM used)
    JOIN used USING (store_number, user_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (checks_before, checks_after),
    checks_before / transactions_before AS check_rate_before,
    checks_after / transactions_after AS check_rate_after
FROM splits
WHERE transactions_before >= 30 AND transactions_after >= 30
QUALIFY row_number() OVER (
    PARTITION BY store_number, user_id
    ORDER BY abs(checks_before * transactions_after - checks_after * transactions_before) DESC,
        change_date
) = 1
