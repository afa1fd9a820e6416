-- uses: sales
SELECT
    store_number,
    isodow(transaction_datetime) AS day_of_week_num,
    hour(transaction_datetime) AS hour_of_day,
    count(*) AS transactions,
    avg(id_check_complete::INT) AS check_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY store_number) AS share_of_shop
FROM sales
WHERE transaction_datetime IS NOT NULL
GROUP BY store_number, day_of_week_num, hour_of_day
