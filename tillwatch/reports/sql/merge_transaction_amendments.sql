-- uses: sales, usable_amendments
SELECT * EXCLUDE (received_at, readable)
FROM sales
ANTI JOIN usable_amendments USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (amendment_id, action, amended_at)
FROM usable_amendments
QUALIFY action = 'upsert' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY amended_at DESC, amendment_id DESC
) = 1
