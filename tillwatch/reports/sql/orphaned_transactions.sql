-- uses: sales, shops
SELECT * EXCLUDE (readable)
FROM sales
ANTI JOIN shops USING (store_number)
