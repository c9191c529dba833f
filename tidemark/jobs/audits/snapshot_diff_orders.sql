-- The orders that differ between the prior and the current state.
SELECT order_id,
       CASE WHEN o.order_id IS NULL THEN 'inserted' WHEN n.order_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       CASE WHEN change_type <> 'updated' THEN '' ELSE concat_ws(',',
           CASE WHEN o.user_id IS DISTINCT FROM n.user_id THEN 'user_id' END,
           CASE WHEN o.total_price IS DISTINCT FROM n.total_price THEN 'total_price' END,
           CASE WHEN o.discountcode IS DISTINCT FROM n.discountcode THEN 'discountcode' END,
           CASE WHEN o.delivery_method IS DISTINCT FROM n.delivery_method THEN 'delivery_method' END,
           CASE WHEN o.delivery_price IS DISTINCT FROM n.delivery_price THEN 'delivery_price' END,
           CASE WHEN o.vendortxcode IS DISTINCT FROM n.vendortxcode THEN 'vendortxcode' END,
           CASE WHEN o.order_progress_id IS DISTINCT FROM n.order_progress_id THEN 'order_progress_id' END,
           CASE WHEN o.discount IS DISTINCT FROM n.discount THEN 'discount' END,
           CASE WHEN o.vat IS DISTINCT FROM n.vat THEN 'vat' END,
           CASE WHEN o.vat_value IS DISTINCT FROM n.vat_value THEN 'vat_value' END,
           CASE WHEN o.added IS DISTINCT FROM n.added THEN 'added' END,
           CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END
       ) END AS changed_columns
FROM prior_orders o FULL JOIN shop_orders n USING (order_id)
WHERE change_type <> 'updated' OR changed_columns <> ''
