-- Every text value of the landed tables, null if empty, and whether it is unreadable.
-- uses: flag_words
WITH cells AS (
    SELECT 'shop_dimensions' AS table_name, column_name, value, sender
    FROM (SELECT *, store_number AS sender FROM shop_dimensions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sender))))
    UNION ALL
    SELECT 'till_transactions', column_name, value, sender
    FROM (SELECT *, store_number AS sender FROM till_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sender, received_at))))
    UNION ALL
    SELECT 'test_purchases', column_name, value, sender
    FROM (SELECT *, store_number AS sender FROM test_purchases)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sender, received_at))))
    UNION ALL
    SELECT 'transaction_amendments', column_name, value, sender
    FROM (SELECT *, store_number AS sender FROM transaction_amendments)
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (sender, amendment_id, amended_at))))
)
SELECT
    table_name,
    column_name,
    nullif(value, '') AS value,
    value <> '' AND CASE
        WHEN suffix(column_name, '_date')
            THEN try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
        WHEN suffix(column_name, '_time')
            THEN NOT regexp_full_match(value, '([01]\d|2[0-3])(:[0-5]\d){1,2}')
        WHEN column_name IN ('id_check_complete', 'id_check_passed', 'test_purchase_pass')
            THEN word IS NULL
    END AS is_unreadable,
    lpad(nullif(sender, ''), 3, '0') AS store_number
FROM cells
LEFT JOIN flag_words ON word = lower(value)
