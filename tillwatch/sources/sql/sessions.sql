-- Typed training sessions. Unreadable dates are null.
SELECT
    lpad(nullif(store_number, ''), 3, '0') AS store_number,
    nullif(user_id, '') AS user_id,
    try_cast(regexp_extract(session_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS session_date,
    nullif(course, '') AS course
FROM training_sessions
