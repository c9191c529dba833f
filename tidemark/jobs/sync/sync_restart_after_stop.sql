-- Users and orders as a sync that never stopped leaves them.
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
synced AS (
    SELECT * FROM stored ANTI JOIN batch USING (table_name, row_key)
    UNION ALL
    SELECT table_name, row_key, changed_at FROM batch
)
SELECT * FROM synced WHERE table_name IN ('users', 'orders')
