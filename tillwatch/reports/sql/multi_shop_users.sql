-- uses: cashier_sales
SELECT
    user_id,
    count(DISTINCT store_number) AS shops,
    string_agg(DISTINCT store_number, ', ' ORDER BY store_number) AS store_numbers,
    first(store_number ORDER BY sales_there DESC, store_number) AS main_store,
    count(*) AS total_transactions,
    avg(id_check_complete::INT) AS check_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY store_number, user_id) AS sales_there FROM cashier_sales
)
GROUP BY user_id
HAVING count(DISTINCT store_number) > 1
