-- uses: cashier_sales
WITH RECURSIVE staff AS (
    SELECT DISTINCT store_number, user_id FROM cashier_sales
),
links AS (
    SELECT DISTINCT here.store_number AS source, there.store_number AS target
    FROM staff AS here
    JOIN staff AS there USING (user_id)
),
reachable AS (
    SELECT source, target FROM links
    UNION
    SELECT reachable.source, links.target
    FROM reachable
    JOIN links ON links.source = reachable.target
),
membership AS (
    SELECT source AS store_number, min(target) AS group_id FROM reachable GROUP BY ALL
),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT store_number) AS group_shops,
        count(DISTINCT user_id) AS group_users
    FROM membership
    JOIN staff USING (store_number)
    GROUP BY ALL
)
SELECT store_number, group_id, group_shops, group_users
FROM membership
JOIN sizes USING (group_id)
