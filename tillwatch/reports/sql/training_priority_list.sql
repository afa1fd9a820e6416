-- uses: raised_signals
SELECT
    store_number,
    row_number() OVER (
        PARTITION BY store_number
        ORDER BY signals DESC, has_recent_test_purchase_fail DESC, total_transactions DESC, user_id
    )::INT AS priority,
    user_id,
    signals,
    has_recent_test_purchase_fail,
    total_transactions
FROM raised_signals
WHERE store_number IS NOT NULL AND user_id IS NOT NULL AND signals > 0
QUALIFY priority <= 5
