-- The typed shop list.
SELECT
    lpad(nullif(store_number, ''), 3, '0') AS store_number,
    nullif(shop_name, '') AS shop_name,
    nullif(region, '') AS region,
    nullif(format, '') AS format
FROM shop_dimensions
