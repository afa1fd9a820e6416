-- uses: sales
SELECT
    store_number,
    user_id,
    count(*) AS checks_completed,
    avg(id_check_passed::INT) AS check_pass_rate
FROM sales
WHERE id_check_complete
GROUP BY ALL
