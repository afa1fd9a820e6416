-- Typed till transactions. Unreadable values are null, and make the row not readable.
-- uses: flag_words
SELECT
    nullif(transaction_id, '') AS transaction_id,
    lpad(nullif(store_number, ''), 3, '0') AS store_number,
    day AS transaction_date,
    clock::VARCHAR AS transaction_time,
    day + clock AS transaction_datetime,
    nullif(user_id, '') AS user_id,
    nullif(category, '') AS category,
    checked.meaning AS id_check_complete,
    passed.meaning AS id_check_passed,
    received_at,
    (day IS NOT NULL OR coalesce(raw.transaction_date, '') = '')
        AND (clock IS NOT NULL OR coalesce(raw.transaction_time, '') = '')
        AND (checked.word IS NOT NULL OR coalesce(raw.id_check_complete, '') = '')
        AND (passed.word IS NOT NULL OR coalesce(raw.id_check_passed, '') = '') AS readable
FROM (
    SELECT
        *,
        try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
        try_cast(regexp_extract(transaction_time, '^([01]\d|2[0-3])(:[0-5]\d){1,2}$') AS TIME)
            AS clock
    FROM till_transactions
) AS raw
LEFT JOIN flag_words AS checked ON checked.word = lower(raw.id_check_complete)
LEFT JOIN flag_words AS passed ON passed.word = lower(raw.id_check_passed)
