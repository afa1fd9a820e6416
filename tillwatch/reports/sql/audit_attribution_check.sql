-- uses: sales, audits
SELECT
    test_purchase_id, store_number, user_id, test_purchase_date, test_purchase_pass,
    CASE
        WHEN store_number IS NULL OR user_id IS NULL OR test_purchase_date IS NULL THEN 'incomplete'
        WHEN EXISTS (
            FROM sales
            WHERE sales.user_id = audits.user_id AND sales.store_number = audits.store_number
                AND transaction_date = test_purchase_date
        ) THEN 'confirmed'
        WHEN EXISTS (
            FROM sales
            WHERE sales.user_id = audits.user_id AND sales.store_number = audits.store_number
        ) THEN 'other day'
        WHEN EXISTS (FROM sales WHERE sales.user_id = audits.user_id) THEN 'other shop'
        ELSE 'unknown user'
    END AS attribution
FROM audits
