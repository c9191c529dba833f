-- The null and dangling values along each link.
WITH names AS (
    SELECT unnest(['order_user', 'line_order', 'line_product', 'line_option', 'option_product',
                   'product_collection', 'cost_collection']) AS link
),
children AS (
    SELECT 'order_user' AS link, [user_id] AS key FROM shop_orders
    UNION ALL SELECT 'line_order', [order_id] FROM shop_order_details
    UNION ALL SELECT 'line_product', [product_id] FROM shop_order_details
    UNION ALL SELECT 'line_option', [product_id, option_id] FROM shop_order_details
    UNION ALL SELECT 'option_product', [product_id] FROM shop_product_options
    UNION ALL SELECT 'product_collection', [collection_id] FROM shop_products
    UNION ALL SELECT 'cost_collection', [collection_id] FROM shop_product_collection
),
parents AS (
    SELECT 'order_user' AS link, [user_id] AS key FROM shop_users
    UNION SELECT 'line_order', [order_id] FROM shop_orders
    UNION SELECT 'line_product', [id] FROM shop_products
    UNION SELECT 'line_option', [product_id, id] FROM shop_product_options
    UNION SELECT 'option_product', [id] FROM shop_products
    UNION SELECT 'product_collection', [id] FROM shop_collections
    UNION SELECT 'cost_collection', [id] FROM shop_collections
)
SELECT n.link,
       count(c.key) AS child_rows,
       count(*) FILTER (WHERE list_count(c.key) < len(c.key)) AS null_rows,
       count(*) FILTER (WHERE list_count(c.key) = len(c.key) AND p.key IS NULL) AS orphan_rows,
       count(DISTINCT c.key) FILTER (WHERE list_count(c.key) = len(c.key) AND p.key IS NULL) AS orphan_keys
FROM names n
LEFT JOIN children c ON c.link = n.link
LEFT JOIN parents p ON p.link = c.link AND p.key = c.key
GROUP BY n.link
