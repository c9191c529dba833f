-- The amounts of the order-line fact, with every step taken in 32 bits.
WITH inputs AS (
    SELECT l.order_detail_id, coalesce(c.cost_price, 0)::FLOAT AS cost_price, coalesce(l.price, 0)::FLOAT AS price,
           o.total_price::FLOAT AS total, o.discount::FLOAT AS order_discount, o.vat::FLOAT AS vat
    FROM shop_order_details l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
)
SELECT order_detail_id, cost_price, price,
       CASE WHEN order_discount > 0 THEN (price / nullif(total, 0))::FLOAT * order_discount ELSE 0 END::FLOAT AS discount,
       CASE WHEN vat > 0 THEN (price / (100 + vat)::FLOAT)::FLOAT * vat ELSE 0 END::FLOAT AS vat_value
FROM inputs
