-- uses: user_check_rate_flags, shop_directory
WITH peers AS (
    SELECT
        * EXCLUDE (low_cutoff, high_cutoff),
        quantile_cont(check_complete_rate, [0.05, 0.85]::DOUBLE[])
            FILTER (total_transactions >= 10) OVER (PARTITION BY region, format) AS rates
    FROM user_check_rate_flags
    JOIN shop_directory USING (store_number)
)
SELECT
    store_number, user_id, region, format, total_transactions, check_complete_rate,
    greatest(rates[1], 0.05) AS low_cutoff,
    least(rates[2], 0.5) AS high_cutoff,
    CASE
        WHEN total_transactions <= 10 THEN 'Unscored - low volume'
        WHEN check_complete_rate - low_cutoff < 1e-14 THEN 'Very low - rarely checking ID'
        WHEN high_cutoff - check_complete_rate < 1e-14 THEN 'Very high - checking almost everyone'
        ELSE 'Normal'
    END AS peer_flag,
    check_rate_flag AS estate_flag
FROM peers
