-- The rows beyond each table's mark, and whether the target has their key.
WITH stored AS (
    SELECT 'users' AS table_name, user_id AS row_key, last_updated AS changed_at FROM prior_users
    UNION ALL
    SELECT 'orders', order_id, updated_at FROM prior_orders
    UNION ALL
    SELECT 'collections', id, updated_at FROM prior_collections
),
source AS (
    SELECT 'users' AS table_name, user_id AS row_key, last_updated AS changed_at FROM shop_users
    UNION ALL
    SELECT 'orders', order_id, updated_at FROM shop_orders
    UNION ALL
    SELECT 'collections', id, updated_at FROM shop_collections
),
marks AS (
    SELECT table_name, max(row_key) AS last_id, max(changed_at) AS last_updated
    FROM stored
    GROUP BY table_name
),
batch AS (
    SELECT source.*, coalesce(row_key > last_id, true) AS is_new
    FROM source LEFT JOIN marks USING (table_name)
    WHERE is_new OR changed_at > coalesce(last_updated, '-infinity')
)
SELECT b.table_name, b.row_key, b.changed_at,
       CASE WHEN b.is_new THEN 'new' ELSE 'changed' END AS reason,
       CASE WHEN t.row_key IS NULL THEN 'insert' ELSE 'replace' END AS load_action
FROM batch b
LEFT JOIN stored t ON t.table_name = b.table_name AND t.row_key = b.row_key
