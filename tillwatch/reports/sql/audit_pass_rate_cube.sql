-- uses: test_purchases_processed, shop_directory
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(region) = 0, 'region', NULL),
        if(grouping(format) = 0, 'format', NULL),
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(day_of_week) = 0, 'day_of_week', NULL),
        if(grouping(time_of_day_band) = 0, 'time_of_day_band', NULL)
    ), ''), 'all') AS grouped_by,
    region, format, category, day_of_week, time_of_day_band,
    count(*) AS test_purchases,
    count(*) FILTER (test_purchase_pass) / count(*) AS pass_rate
FROM test_purchases_processed
LEFT JOIN shop_directory USING (store_number)
GROUP BY CUBE (region, format, category, day_of_week, time_of_day_band)
HAVING count(*) > 0
