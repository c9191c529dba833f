-- The ten best-selling stock codes of each collection.
WITH sales AS (
    SELECT p.collection_id, s.sku, count(*) AS units, coalesce(sum(l.price), 0) AS revenue
    FROM shop_order_details l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
    GROUP BY ALL
)
SELECT collection_id, (row_number() OVER (PARTITION BY collection_id ORDER BY units DESC, sku))::INTEGER AS sales_rank,
       sku, units, revenue
FROM sales
QUALIFY sales_rank <= 10
