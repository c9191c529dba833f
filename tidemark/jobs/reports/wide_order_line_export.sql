-- The order-line fact with its order, user and collection.
SELECT l.order_detail_id, l.order_id, o.user_id,
       CASE u.gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
       u.partnership,
       CASE left(o.vendortxcode, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal' WHEN 'OO' THEN 'Ogone'
            WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
       p.collection_id, n.name AS collection_name, s.sku,
       coalesce(l.price, 0) AS price, coalesce(c.cost_price, 0) AS cost_price,
       date_trunc('month', o.added)::DATE AS order_month
FROM shop_order_details l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN shop_products p ON p.id = l.product_id
JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
LEFT JOIN shop_users u ON u.user_id = o.user_id
LEFT JOIN shop_collections n ON n.id = p.collection_id
