-- Orders and revenue per day and payment method, with a seven-day trailing total.
WITH days AS (
    SELECT added::DATE AS order_date,
           CASE left(vendortxcode, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal' WHEN 'OO' THEN 'Ogone'
                WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
           count(*) AS order_count,
           coalesce(sum(total_price), 0) AS revenue,
           coalesce(sum(delivery_price), 0) AS delivery_revenue
    FROM shop_orders
    WHERE added IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY payment_method ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d
FROM days
