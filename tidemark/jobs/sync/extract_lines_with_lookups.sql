-- The lines beyond the mark of the prior fact table, and the rows of the four lookups that they match.
WITH mark AS (
    SELECT max(l.order_detail_id) AS last_id
    FROM shop_order_details l
    JOIN prior_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
),
batch AS (
    SELECT l.* FROM shop_order_details l, mark WHERE coalesce(order_detail_id > last_id, true)
),
stock AS (
    SELECT p.collection_id, s.sku
    FROM batch l
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
)
SELECT 'shop_order_details' AS table_name, order_detail_id, order_id, product_id, option_id,
       NULL::BIGINT AS collection_id, NULL::VARCHAR AS sku, price AS amount
FROM batch
UNION ALL
SELECT 'shop_orders', NULL, order_id, NULL, NULL, NULL, NULL, total_price
FROM shop_orders SEMI JOIN batch USING (order_id)
UNION ALL
SELECT 'shop_products', NULL, NULL, id, NULL, collection_id, NULL, NULL
FROM shop_products p SEMI JOIN batch l ON l.product_id = p.id
UNION ALL
SELECT 'shop_product_options', NULL, NULL, product_id, id, NULL, sku, NULL
FROM shop_product_options s SEMI JOIN batch l ON l.product_id = s.product_id AND l.option_id = s.id
UNION ALL
SELECT 'shop_product_collection', NULL, NULL, NULL, NULL, collection_id, sku, cost_price
FROM shop_product_collection SEMI JOIN stock USING (collection_id, sku)
