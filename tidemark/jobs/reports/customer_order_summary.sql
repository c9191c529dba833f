-- Each user's lifetime orders.
WITH paced AS (
    SELECT user_id, order_id, total_price, added,
           added::DATE - lag(added::DATE) OVER (PARTITION BY user_id ORDER BY added, order_id) AS pause,
           CASE left(vendortxcode, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal' WHEN 'OO' THEN 'Ogone'
                WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS method
    FROM shop_orders
)
SELECT user_id, count(order_id) AS order_count, coalesce(sum(total_price), 0) AS spend,
       min(added) AS first_order, max(added) AS last_order, max(pause)::INTEGER AS longest_pause_days,
       last(method ORDER BY added, order_id) FILTER (WHERE added IS NOT NULL) AS last_payment_method
FROM shop_users LEFT JOIN paced USING (user_id)
GROUP BY user_id
