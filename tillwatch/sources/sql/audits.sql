-- Typed audit reports. Unreadable values are null.
-- uses: flag_words
SELECT
    nullif(test_purchase_id, '') AS test_purchase_id,
    lpad(nullif(store_number, ''), 3, '0') AS store_number,
    day AS test_purchase_date,
    clock::VARCHAR AS test_purchase_time,
    day + clock AS test_purchase_datetime,
    nullif(user_id, '') AS user_id,
    nullif(category, '') AS category,
    meaning AS test_purchase_pass,
    received_at
FROM (
    SELECT
        *,
        try_cast(regexp_extract(test_purchase_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
        try_cast(regexp_extract(test_purchase_time, '^([01]\d|2[0-3])(:[0-5]\d){1,2}$') AS TIME)
            AS clock
    FROM test_purchases
) AS raw
LEFT JOIN flag_words ON word = lower(raw.test_purchase_pass)
