-- uses: user_category_check_rate_stats
SELECT
    * EXCLUDE (gap),
    round(gap * 10000) / 10000 + 0.0 AS gap_vs_baseline,
    CASE
        WHEN category_transactions <= 5 THEN 'Unscored - low volume'
        WHEN gap >= 0.15 OR category_check_rate = 0 AND category_transactions >= 15
            THEN 'Low - below own baseline'
        WHEN gap <= -0.15 THEN 'High - above own baseline'
        ELSE 'Normal'
    END AS category_check_rate_flag
FROM (
    SELECT *, baseline_check_rate - category_check_rate AS gap FROM user_category_check_rate_stats
)
