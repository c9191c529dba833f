-- What a first load and a following sync do to each of the four tables.
WITH names AS (
    SELECT unnest(['users', 'orders', 'order_details', 'collections']) AS table_name
),
stored AS (
    SELECT 'users' AS table_name, user_id AS row_key, last_updated AS changed_at FROM prior_users
    UNION ALL
    SELECT 'orders', order_id, updated_at FROM prior_orders
    UNION ALL
    SELECT 'collections', id, updated_at FROM prior_collections
    UNION ALL
    SELECT 'order_details', l.order_detail_id, NULL
    FROM shop_order_details l
    JOIN prior_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
),
source AS (
    SELECT 'users' AS table_name, user_id AS row_key, last_updated AS changed_at FROM shop_users
    UNION ALL
    SELECT 'orders', order_id, updated_at FROM shop_orders
    UNION ALL
    SELECT 'collections', id, updated_at FROM shop_collections
    UNION ALL
    SELECT 'order_details', l.order_detail_id, NULL
    FROM shop_order_details l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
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
SELECT 1 AS run_no, table_name, count(row_key) AS batch_rows, 0::BIGINT AS replaced_rows,
       count(row_key) AS target_rows, max(row_key) AS last_id, max(changed_at) AS last_updated
FROM names LEFT JOIN stored USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 2, n.table_name,
       (SELECT count(*) FROM batch b WHERE b.table_name = n.table_name),
       (SELECT count(*) FROM stored t SEMI JOIN batch USING (table_name, row_key) WHERE t.table_name = n.table_name),
       count(row_key), max(row_key), max(changed_at)
FROM names n LEFT JOIN synced USING (table_name)
GROUP BY n.table_name
