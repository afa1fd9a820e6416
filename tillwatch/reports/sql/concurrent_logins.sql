-- uses: cashier_sales
SELECT
    user_id,
    count(*) AS shared_hours,
    max(shops) AS most_shops,
    sum(sold)::BIGINT AS transactions,
    min(hour) AS first_hour,
    max(hour) AS last_hour
FROM (
    SELECT
        user_id,
        date_trunc('hour', transaction_datetime) AS hour,
        count(DISTINCT store_number) AS shops,
        count(*) AS sold
    FROM cashier_sales
    GROUP BY ALL
)
WHERE hour IS NOT NULL AND shops > 1
GROUP BY ALL
