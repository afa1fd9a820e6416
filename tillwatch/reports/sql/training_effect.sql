-- uses: sales, audits, sessions
WITH courses AS (
    SELECT DISTINCT * FROM sessions
    WHERE store_number IS NOT NULL AND user_id IS NOT NULL AND session_date IS NOT NULL
),
work AS (
    SELECT store_number, user_id, transaction_date AS day, id_check_complete::INT AS checked
    FROM sales
    UNION ALL BY NAME
    SELECT store_number, user_id, test_purchase_date AS day, (test_purchase_pass IS TRUE)::INT AS won
    FROM audits
),
firsts AS (SELECT user_id, min(session_date) AS first_session FROM sessions GROUP BY ALL),
nearby AS (
    SELECT
        courses.*, checked, won,
        session_date - day BETWEEN 1 AND 90 AS earlier,
        day - session_date BETWEEN 1 AND 90 AS later,
        work.user_id = courses.user_id AS own,
        work.user_id IS NOT NULL AND coalesce(first_session > session_date + 90, true) AS peer
    FROM courses
    LEFT JOIN work USING (store_number)
    LEFT JOIN firsts ON firsts.user_id = work.user_id
)
SELECT
    store_number, user_id, session_date, course,
    count(*) FILTER (own AND earlier AND won IS NULL) AS transactions_before,
    count(*) FILTER (own AND later AND won IS NULL) AS transactions_after,
    avg(checked) FILTER (own AND earlier) AS check_rate_before,
    avg(checked) FILTER (own AND later) AS check_rate_after,
    avg(checked) FILTER (peer AND earlier) AS peer_check_rate_before,
    avg(checked) FILTER (peer AND later) AS peer_check_rate_after,
    (check_rate_after - check_rate_before)
        - (peer_check_rate_after - peer_check_rate_before) AS check_rate_effect,
    count(won) FILTER (own AND earlier) AS audits_before,
    count(won) FILTER (own AND later) AS audits_after,
    avg(won) FILTER (own AND earlier) AS audit_pass_rate_before,
    avg(won) FILTER (own AND later) AS audit_pass_rate_after,
    avg(won) FILTER (peer AND earlier) AS peer_audit_pass_rate_before,
    avg(won) FILTER (peer AND later) AS peer_audit_pass_rate_after,
    (audit_pass_rate_after - audit_pass_rate_before)
        - (peer_audit_pass_rate_after - peer_audit_pass_rate_before) AS audit_pass_rate_effect
FROM nearby
GROUP BY store_number, user_id, session_date, course
