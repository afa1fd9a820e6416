WITH mentions AS (
    SELECT lpad(written, 3, '0') AS store_number, written, source
    FROM (
        SELECT store_number AS written, 'shop' AS source FROM shop_dimensions
        UNION ALL
        SELECT store_number, 'sale' FROM till_transactions
        UNION ALL
        SELECT store_number, 'audit' FROM test_purchases
    )
    WHERE written <> ''
),
suspects AS (
    SELECT store_number
    FROM mentions
    GROUP BY ALL
    HAVING max(length(written)) > 3 OR count(*) FILTER (source = 'shop') > 1
)
SELECT
    store_number,
    written AS raw_store_number,
    length(written) > 3 AS truncated,
    count(*) FILTER (source = 'shop') AS shop_rows,
    count(*) FILTER (source = 'sale') AS transactions,
    count(*) FILTER (source = 'audit') AS test_purchases
FROM mentions
SEMI JOIN suspects USING (store_number)
GROUP BY ALL
