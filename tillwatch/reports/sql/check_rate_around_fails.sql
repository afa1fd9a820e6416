-- uses: sales, audits
WITH fails AS (
    SELECT DISTINCT store_number, user_id, test_purchase_date AS fail_date
    FROM audits
    WHERE NOT test_purchase_pass
        AND store_number IS NOT NULL AND user_id IS NOT NULL AND test_purchase_date IS NOT NULL
),
nearby AS (
    SELECT fails.*, transaction_date - fail_date AS days_after, id_check_complete::INT AS checked
    FROM fails
    LEFT JOIN sales USING (store_number, user_id)
)
SELECT
    store_number, user_id, fail_date,
    count(*) FILTER (days_after BETWEEN -30 AND -1) AS transactions_before,
    avg(checked) FILTER (days_after BETWEEN -30 AND -1) AS check_rate_before,
    count(*) FILTER (days_after BETWEEN 1 AND 30) AS transactions_after,
    avg(checked) FILTER (days_after BETWEEN 1 AND 30) AS check_rate_after
FROM nearby
GROUP BY ALL
