-- uses: sales
SELECT max(transaction_date) AS today
FROM sales
