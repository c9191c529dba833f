-- The loaded lines of orders whose terms changed, with their old and new amounts.
SELECT l.order_detail_id, l.order_id,
       CASE WHEN o.discount > 0 THEN coalesce(l.price, 0) / nullif(o.total_price, 0) * o.discount ELSE 0 END AS old_discount,
       CASE WHEN n.discount > 0 THEN coalesce(l.price, 0) / nullif(n.total_price, 0) * n.discount ELSE 0 END AS discount,
       CASE WHEN o.vat > 0 THEN coalesce(l.price, 0) / (100 + o.vat) * o.vat ELSE 0 END AS old_vat_value,
       CASE WHEN n.vat > 0 THEN coalesce(l.price, 0) / (100 + n.vat) * n.vat ELSE 0 END AS vat_value,
       n.added AS created
FROM shop_order_details l
JOIN prior_orders o ON o.order_id = l.order_id
JOIN shop_products p ON p.id = l.product_id
JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
JOIN shop_orders n ON n.order_id = o.order_id
WHERE (o.total_price, o.discount, o.vat, o.added) IS DISTINCT FROM (n.total_price, n.discount, n.vat, n.added)
