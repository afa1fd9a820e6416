-- uses: raised_signals
SELECT
    count(*) FILTER (odd_check_rate) AS check_rate_flags,
    count(*) FILTER (odd_pass_rate) AS pass_rate_flags,
    count(*) FILTER (has_recent_test_purchase_fail) AS recent_fail_flags,
    count(*) FILTER (has_category_check_issue) AS category_check_flags,
    count(*) AS total_users
FROM raised_signals
