-- uses: sales, audits
WITH events (day, category, is_sale, checked, passed) AS (
    SELECT transaction_date, category, true, id_check_complete, NULL FROM sales
    UNION ALL
    SELECT test_purchase_date, category, false, NULL, test_purchase_pass IS TRUE FROM audits
),
weeks AS (
    SELECT
        date_trunc('week', day)::DATE AS week_start,
        category,
        count(*) FILTER (is_sale) AS transactions,
        avg(checked::INT) AS check_rate,
        count(passed) AS test_purchases,
        avg(passed::INT) AS audit_pass_rate
    FROM events
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(earlier.transactions, 0) AS transactions_year_before,
    earlier.check_rate AS check_rate_year_before
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.week_start + 364 = this.week_start
    AND earlier.category IS NOT DISTINCT FROM this.category
