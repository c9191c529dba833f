-- The newest record of each order, as the warehouse stores it.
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
FROM order_extracts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, extract_id DESC) = 1
