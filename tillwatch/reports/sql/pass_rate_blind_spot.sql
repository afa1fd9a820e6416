-- uses: user_pass_rate_flags
SELECT
    store_number,
    user_id,
    checks_completed,
    check_pass_rate,
    if(untested, 'Unscored - insufficient volume for High pass rate check', pass_rate_flag)
        AS pass_rate_flag,
    coalesce(untested AND check_pass_rate >= 0.95, false) AS would_be_high
FROM (
    SELECT *, checks_completed BETWEEN 6 AND 29 AND check_pass_rate >= 0.8 AS untested
    FROM user_pass_rate_flags
)
