-- The orders whose lines do not add up to their total.
WITH totals AS (
    SELECT o.order_id, o.discount, count(l.order_detail_id) AS line_count,
           sum((coalesce(l.price, 0)::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT)::BIGINT AS line_cents,
           (coalesce(o.total_price, 0)::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS total_cents
    FROM shop_orders o LEFT JOIN shop_order_details l USING (order_id)
    GROUP BY o.order_id, o.discount, o.total_price
)
SELECT order_id, line_count, line_cents, total_cents,
       CASE WHEN discount > 0 THEN (total_cents - line_cents) / nullif(total_cents, 0) * discount ELSE 0 END
           AS unallocated_discount
FROM totals
WHERE line_cents <> total_cents
