-- The first row of each listed store number.
-- uses: shops
SELECT DISTINCT ON (store_number) *
FROM shops
WHERE store_number IS NOT NULL
ORDER BY store_number, shop_name NULLS LAST, region NULLS LAST, format NULLS LAST
