-- uses: recent_test_purchase_fails
SELECT user_id, string_agg(category, ', ' ORDER BY category) AS failed_categories
FROM recent_test_purchase_fails
GROUP BY ALL
