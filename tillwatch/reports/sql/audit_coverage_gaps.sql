-- uses: sales, audits, latest_trading_date
SELECT
    store_number,
    user_id,
    count(*) AS recent_transactions,
    max(transaction_date) AS last_transaction_date,
    last_audit_date,
    today - last_audit_date AS days_since_audit
FROM latest_trading_date, sales
LEFT JOIN (SELECT user_id, max(test_purchase_date) AS last_audit_date FROM audits GROUP BY ALL)
    USING (user_id)
WHERE store_number IS NOT NULL AND user_id IS NOT NULL
    AND today - transaction_date <= 90
    AND (last_audit_date IS NULL OR today - last_audit_date > 90)
GROUP BY ALL
