-- uses: sales, audits
SELECT
    table_name,
    record_id,
    count(*) AS row_count,
    count(DISTINCT (store_number, day, clock, user_id, category, flags)) AS versions,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM (
    SELECT
        'till_transactions', transaction_id, store_number, transaction_date, transaction_time,
        user_id, category, [id_check_complete, id_check_passed], received_at
    FROM sales
    UNION ALL
    SELECT
        'test_purchases', test_purchase_id, store_number, test_purchase_date, test_purchase_time,
        user_id, category, [test_purchase_pass], received_at
    FROM audits
) AS records (
    table_name, record_id, store_number, day, clock, user_id, category, flags, received_at
)
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id
HAVING count(*) > 1
