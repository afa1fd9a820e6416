-- The sales that name both a store and a user.
-- uses: sales
SELECT *
FROM sales
WHERE store_number IS NOT NULL AND user_id IS NOT NULL
