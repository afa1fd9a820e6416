-- uses: audits
WITH days AS (
    SELECT user_id, test_purchase_date AS day, count(*) FILTER (NOT test_purchase_pass) AS fails
    FROM audits
    WHERE user_id IS NOT NULL AND test_purchase_date IS NOT NULL AND test_purchase_pass IS NOT NULL
    GROUP BY ALL
)
SELECT
    failed.user_id,
    failed.day AS fail_date,
    failed.fails,
    row_number() OVER (PARTITION BY failed.user_id ORDER BY failed.day) AS fail_number,
    min(later.day) AS retest_date,
    min(later.day) - failed.day AS days_to_retest,
    arg_min(later.fails > 0, later.day) AS retest_failed
FROM days AS failed
LEFT JOIN days AS later ON later.user_id = failed.user_id AND later.day > failed.day
WHERE failed.fails > 0
GROUP BY failed.user_id, failed.day, failed.fails
