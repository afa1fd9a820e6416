-- Which of the four signals each cashier raises, and how many that makes.
-- uses: training_flags
SELECT
    *,
    starts_with(check_rate_flag, 'Very') AS odd_check_rate,
    contains(pass_rate_flag, 'pass rate') AS odd_pass_rate,
    odd_check_rate::INT + odd_pass_rate::INT
        + has_recent_test_purchase_fail::INT + has_category_check_issue::INT AS signals
FROM training_flags
