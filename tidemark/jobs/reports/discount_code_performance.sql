-- The use and the cost of each discount code.
SELECT translate(trim(discountcode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
       count(*) AS order_count, count(DISTINCT user_id) AS user_count, coalesce(sum(total_price), 0) AS revenue,
       coalesce(sum(discount) FILTER (WHERE discount > 0), 0) AS discount_given,
       min(added) AS first_used, max(added) AS last_used
FROM shop_orders
WHERE trim(discountcode, ' ') <> ''
GROUP BY code
