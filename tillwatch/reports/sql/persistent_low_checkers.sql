-- uses: monthly_check_rate_flags, latest_trading_date
WITH low AS (
    SELECT
        *,
        lag(month_start) OVER (PARTITION BY store_number, user_id ORDER BY month_start)
            IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS starts_run
    FROM monthly_check_rate_flags
    WHERE starts_with(check_rate_flag, 'Very low')
        AND store_number IS NOT NULL AND user_id IS NOT NULL
),
runs AS (
    SELECT
        *,
        sum(starts_run::INT) OVER (PARTITION BY store_number, user_id ORDER BY month_start) AS run
    FROM low
)
SELECT
    store_number,
    user_id,
    min(month_start) AS first_month,
    max(month_start) AS last_month,
    count(*) AS run_months,
    sum(total_transactions)::BIGINT AS transactions,
    max(month_start) = (SELECT date_trunc('month', today) FROM latest_trading_date) AS ongoing
FROM runs
GROUP BY store_number, user_id, run
HAVING run_months >= 3
