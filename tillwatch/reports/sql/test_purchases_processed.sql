-- uses: audits
SELECT
    store_number, test_purchase_id, category, user_id, test_purchase_pass, test_purchase_datetime,
    isodow(test_purchase_date) AS day_of_week_num,
    strftime(test_purchase_date, '%A') AS day_of_week,
    coalesce(band, 'Outside typical window') AS time_of_day_band
FROM audits
LEFT JOIN (
    VALUES
        (8, 11, 'Morning (08-12)'),
        (12, 16, 'Afternoon (12-17)'),
        (17, 19, 'Early evening (17-20)'),
        (20, 22, 'Late evening (20-22)')
) AS bands (first_hour, last_hour, band)
    ON hour(test_purchase_datetime) BETWEEN first_hour AND last_hour
