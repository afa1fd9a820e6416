-- uses: sales, pass_rate_by_category
SELECT
    store_number,
    count(*) AS transactions,
    count(pass_rate) AS covered_transactions,
    avg(pass_rate) AS weighted_pass_rate
FROM sales
LEFT JOIN pass_rate_by_category USING (store_number, category)
WHERE store_number IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
