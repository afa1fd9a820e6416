-- uses: raw_cells
SELECT table_name, column_name, value, store_number, count(*) AS row_count
FROM raw_cells
WHERE is_unreadable
GROUP BY ALL
