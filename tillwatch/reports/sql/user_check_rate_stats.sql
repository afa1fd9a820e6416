-- uses: sales
SELECT
    store_number,
    user_id,
    count(*) AS total_transactions,
    count(*) FILTER (id_check_complete) / nullif(count(id_check_complete), 0) AS check_complete_rate
FROM sales
GROUP BY ALL
