-- The orders beyond the mark of the prior state.
WITH batch AS (
    SELECT s.*
    FROM shop_orders s, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders) mark
    WHERE mark.last_id IS NULL
       OR s.order_id > mark.last_id
       OR s.updated_at > coalesce(mark.last_updated, '-infinity')
)
SELECT order_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(vendortxcode, '') AS checkout_id,
       coalesce(total_price, 0) AS total_price,
       discountcode,
       coalesce(delivery_price, 0) AS delivery_price,
       coalesce(order_progress_id, 0) AS order_progress_id,
       CASE left(vendortxcode, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal' WHEN 'OO' THEN 'Ogone'
            WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
       added AS created,
       updated_at AS updated
FROM batch
