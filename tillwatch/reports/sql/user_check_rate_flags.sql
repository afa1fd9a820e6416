-- Interpolating between equal rates can be off in the last bit, hence the margin.
-- uses: user_check_rate_stats, check_rate_bounds
SELECT
    *,
    CASE
        WHEN total_transactions <= 10 THEN 'Unscored - low volume'
        WHEN check_complete_rate - low_cutoff < 1e-14 THEN 'Very low - rarely checking ID'
        WHEN high_cutoff - check_complete_rate < 1e-14 THEN 'Very high - checking almost everyone'
        ELSE 'Normal'
    END AS check_rate_flag
FROM user_check_rate_stats, check_rate_bounds
