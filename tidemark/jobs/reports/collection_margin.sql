-- The totals and the margin of each collection.
WITH facts AS (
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
)
SELECT collection_id, name AS collection_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(price) AS revenue, coalesce(sum(discount), 0) AS discount, sum(vat_value) AS vat_value, sum(cost_price) AS cost,
       sum(price) - coalesce(sum(discount), 0) - sum(vat_value) - sum(cost_price) AS margin
FROM facts LEFT JOIN shop_collections ON id = collection_id
GROUP BY collection_id, name
