-- The rows that differ although no sync takes them.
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
),
differing AS (
    SELECT 'users' AS table_name, user_id AS row_key FROM (FROM prior_users EXCEPT FROM shop_users)
    UNION
    SELECT 'users', user_id FROM (FROM shop_users EXCEPT FROM prior_users)
    UNION
    SELECT 'orders' AS table_name, order_id AS row_key FROM (FROM prior_orders EXCEPT FROM shop_orders)
    UNION
    SELECT 'orders', order_id FROM (FROM shop_orders EXCEPT FROM prior_orders)
    UNION
    SELECT 'collections' AS table_name, id AS row_key FROM (FROM prior_collections EXCEPT FROM shop_collections)
    UNION
    SELECT 'collections', id FROM (FROM shop_collections EXCEPT FROM prior_collections)
)
SELECT table_name, row_key,
       CASE WHEN s.row_key IS NULL THEN 'deleted'
            WHEN t.row_key IS NULL THEN 'late_insert'
            WHEN s.changed_at IS NOT DISTINCT FROM t.changed_at THEN 'silent'
            WHEN s.changed_at = last_updated THEN 'same_time'
            ELSE 'late_update' END AS cause
FROM (FROM differing ANTI JOIN batch USING (table_name, row_key))
LEFT JOIN source s USING (table_name, row_key)
LEFT JOIN stored t USING (table_name, row_key)
LEFT JOIN marks USING (table_name)
