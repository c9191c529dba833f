-- Each table's greatest key and latest change time.
WITH marks AS (
    SELECT 'prior_users' AS table_name, max(user_id) AS last_id, max(last_updated) AS last_updated FROM prior_users
    UNION ALL
    SELECT 'prior_orders', max(order_id), max(updated_at) FROM prior_orders
    UNION ALL
    SELECT 'prior_collections', max(id), max(updated_at) FROM prior_collections
    UNION ALL
    SELECT 'shop_order_details', max(order_detail_id), NULL FROM shop_order_details
)
SELECT *, coalesce(last_updated, TIMESTAMP '2025-01-01 00:00:00') AS mark_time
FROM marks
