-- uses: user_category_check_rate_flags
WITH scored AS (
    SELECT store_number, user_id, category, starts_with(category_check_rate_flag, 'Low') AS low
    FROM user_category_check_rate_flags
    WHERE category_transactions > 5
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    count(*) AS cashiers,
    count(*) FILTER (a.low) AS low_a,
    count(*) FILTER (b.low) AS low_b,
    count(*) FILTER (a.low AND b.low) AS low_both,
    low_both * cashiers / (low_a * low_b) AS lift
FROM scored AS a
JOIN scored AS b USING (store_number, user_id)
WHERE a.category < b.category
GROUP BY a.category, b.category
HAVING low_both > 0
