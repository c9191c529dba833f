-- Per hundred order ids, whether both tables hold the same rows.
WITH equal AS (
    SELECT * FROM shop_orders INTERSECT SELECT * FROM prior_orders
)
SELECT order_id - (order_id % 100 + 100) % 100 AS range_start,
       count(*) FILTER (WHERE in_source) AS source_rows,
       count(*) FILTER (WHERE NOT in_source) AS target_rows,
       bool_and(order_id IN (SELECT order_id FROM equal)) AS in_step
FROM (SELECT order_id, true AS in_source FROM shop_orders UNION ALL SELECT order_id, false FROM prior_orders)
GROUP BY range_start
