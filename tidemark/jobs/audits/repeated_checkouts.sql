-- The checkout codes on more than one order.
SELECT vendortxcode AS checkout_id, count(*) AS order_count, count(DISTINCT user_id) AS user_count,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id,
       coalesce(sum(total_price) FILTER (WHERE place > 1), 0) AS repeated_total
FROM (SELECT *, row_number() OVER (PARTITION BY vendortxcode ORDER BY order_id) AS place FROM shop_orders)
WHERE vendortxcode <> ''
GROUP BY vendortxcode
HAVING count(*) > 1
