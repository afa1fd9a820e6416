-- uses: raw_cells
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS missing,
    count(*) FILTER (is_unreadable) AS unreadable,
    count(DISTINCT value) AS distinct_values,
    coalesce(max(length(value)), 0) AS max_length
FROM raw_cells
GROUP BY ALL
