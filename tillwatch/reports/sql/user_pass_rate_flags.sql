-- uses: user_pass_rate_stats
SELECT
    *,
    0.8::DOUBLE AS low_pass_rate,
    0.95::DOUBLE AS high_pass_rate,
    CASE
        WHEN checks_completed <= 5 THEN 'Unscored - low volume'
        WHEN check_pass_rate < 0.8 THEN 'Low pass rate - possible mislogging'
        WHEN check_pass_rate >= 0.95 AND checks_completed >= 30 THEN 'High pass rate'
        ELSE 'Normal'
    END AS pass_rate_flag
FROM user_pass_rate_stats
