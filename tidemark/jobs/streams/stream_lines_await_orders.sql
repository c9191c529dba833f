-- Each line of a delivered order, priced by that order's newest record.
WITH newest AS (
    SELECT * FROM order_extracts
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, extract_id DESC) = 1
)
SELECT l.order_detail_id, l.order_id, o.extract_id, coalesce(l.price, 0) AS price,
       CASE WHEN o.discount > 0 THEN coalesce(l.price, 0) / nullif(o.total_price, 0) * o.discount ELSE 0 END AS discount,
       CASE WHEN o.vat > 0 THEN coalesce(l.price, 0) / (100 + o.vat) * o.vat ELSE 0 END AS vat_value
FROM shop_order_details l JOIN newest o ON o.order_id = l.order_id
