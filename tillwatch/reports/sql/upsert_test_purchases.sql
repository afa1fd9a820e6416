-- uses: audits
SELECT DISTINCT ON (test_purchase_id) *
FROM audits
WHERE test_purchase_id IS NOT NULL
ORDER BY
    test_purchase_id,
    received_at DESC,
    test_purchase_pass NULLS LAST,
    store_number NULLS LAST,
    test_purchase_date NULLS LAST,
    test_purchase_time NULLS LAST,
    user_id NULLS LAST,
    category NULLS LAST
