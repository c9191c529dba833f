-- The lines that do not give exactly one fact row.
WITH matches AS (
    SELECT l.order_detail_id, count(*) AS fact_rows
    FROM shop_order_details l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
    GROUP BY l.order_detail_id
)
SELECT l.order_detail_id,
       CASE WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'no_order'
            WHEN NOT EXISTS (FROM shop_products p WHERE p.id = l.product_id) THEN 'no_product'
            WHEN NOT EXISTS (FROM shop_product_options s WHERE s.product_id = l.product_id AND s.id = l.option_id)
                THEN 'no_option'
            WHEN m.fact_rows IS NULL THEN 'no_cost'
            ELSE 'multiplied' END AS problem,
       coalesce(m.fact_rows, 0) AS fact_rows,
       l.price
FROM shop_order_details l LEFT JOIN matches m USING (order_detail_id)
WHERE m.fact_rows IS DISTINCT FROM 1
