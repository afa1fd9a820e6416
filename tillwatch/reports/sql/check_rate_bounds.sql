-- uses: user_check_rate_stats
SELECT greatest(rates[1], 0.05) AS low_cutoff, least(rates[2], 0.5) AS high_cutoff
FROM (
    SELECT quantile_cont(check_complete_rate, [0.05, 0.85]::DOUBLE[]) AS rates
    FROM user_check_rate_stats
    WHERE total_transactions >= 10
)
