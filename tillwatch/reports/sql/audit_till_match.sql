-- uses: sales, audits
SELECT
    test_purchase_id, audit.store_number, audit.user_id, test_purchase_datetime, test_purchase_pass,
    transaction_id,
    id_check_complete,
    date_diff('second', test_purchase_datetime, transaction_datetime) AS offset_seconds,
    id_check_complete = test_purchase_pass AS log_agrees
FROM (SELECT *, row_number() OVER () AS report FROM audits) AS audit
LEFT JOIN sales
    ON sales.store_number = audit.store_number
    AND sales.user_id = audit.user_id
    AND sales.category = audit.category
    AND abs(date_diff('second', test_purchase_datetime, transaction_datetime)) <= 600
QUALIFY row_number() OVER (
    PARTITION BY report
    ORDER BY abs(offset_seconds), offset_seconds,
        transaction_id NULLS LAST, id_check_complete NULLS LAST
) = 1
