-- uses: shop_overall_performance, raised_signals
SELECT
    scorecard.*,
    count(*) FILTER (odd_check_rate) AS check_rate_flags,
    count(*) FILTER (odd_pass_rate) AS pass_rate_flags,
    count(*) FILTER (has_recent_test_purchase_fail) AS recent_fail_flags,
    count(*) FILTER (has_category_check_issue) AS category_check_flags,
    count(signals) AS total_users,
    count(*) FILTER (signals > 0) AS flagged_users
FROM shop_overall_performance AS scorecard
LEFT JOIN raised_signals USING (store_number)
GROUP BY ALL
