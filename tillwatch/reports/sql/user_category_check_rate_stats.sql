-- uses: sales
SELECT DISTINCT
    store_number,
    user_id,
    category,
    count(*) OVER in_category AS category_transactions,
    avg(id_check_complete::INT) OVER in_category AS category_check_rate,
    avg(id_check_complete::INT) OVER (PARTITION BY store_number, user_id) AS baseline_check_rate
FROM sales
WHERE store_number IS NOT NULL AND user_id IS NOT NULL
WINDOW in_category AS (PARTITION BY store_number, user_id, category)
