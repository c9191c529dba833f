-- The first 1000 new fact rows, and any more of the line that the last of them belongs to.
WITH loaded AS (
    SELECT l.order_detail_id
    FROM shop_order_details l
    JOIN prior_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
),
facts AS (
    SELECT l.order_detail_id, l.order_id, s.sku, p.collection_id,
           coalesce(c.cost_price, 0) AS cost_price,
           coalesce(l.price, 0) AS price,
           CASE WHEN o.discount > 0 THEN coalesce(l.price, 0) / nullif(o.total_price, 0) * o.discount ELSE 0 END AS discount,
           CASE WHEN o.vat > 0 THEN coalesce(l.price, 0) / (100 + o.vat) * o.vat ELSE 0 END AS vat_value,
           o.added AS created,
           NULL::TIMESTAMP AS updated
    FROM shop_order_details l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
),
pending AS (
    SELECT * FROM facts
    WHERE coalesce(order_detail_id > (SELECT max(order_detail_id) FROM loaded), true)
)
SELECT order_detail_id, order_id, sku, collection_id, cost_price, price
FROM pending
QUALIFY rank() OVER (ORDER BY order_detail_id) <= 1000
