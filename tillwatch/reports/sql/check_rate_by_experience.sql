-- uses: sales
SELECT
    (working_day - 1) // 5 * 5 + 1 AS from_working_day,
    count(DISTINCT user_id) AS users,
    count(*) AS transactions,
    avg(id_check_complete::INT) AS check_rate,
    avg(id_check_passed::INT) FILTER (id_check_complete) AS check_pass_rate
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY transaction_date) AS working_day
    FROM sales
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
)
GROUP BY ALL
