-- uses: sales
SELECT
    store_number,
    user_id,
    count(*) AS total_transactions,
    count(id_check_passed) FILTER (NOT id_check_complete) AS outcome_without_check,
    count(*) FILTER (id_check_complete AND id_check_passed IS NULL) AS check_without_outcome,
    count(*) - count(id_check_complete) AS check_unknown,
    (outcome_without_check + check_without_outcome + check_unknown) / count(*) AS problem_rate
FROM sales
GROUP BY store_number, user_id
HAVING problem_rate > 0
