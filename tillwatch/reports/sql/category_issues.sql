-- uses: user_category_check_rate_flags
SELECT user_id, string_agg(category, ', ' ORDER BY category) AS flagged_categories
FROM user_category_check_rate_flags
WHERE category_check_rate_flag = 'Low - below own baseline'
GROUP BY ALL
