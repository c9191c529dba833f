-- For each look-back, the orders that a sync would take, take in vain, and still miss.
WITH lookbacks AS (
    SELECT unnest([0, 1, 24, 72, 168, 720]) AS lookback_hours
),
mark AS (
    SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders
),
judged AS (
    SELECT lookback_hours,
           order_id IN (SELECT order_id FROM (FROM shop_orders EXCEPT FROM prior_orders)) AS differs,
           coalesce(order_id > last_id, true)
               OR coalesce(updated_at >= coalesce(last_updated - to_hours(lookback_hours), '-infinity'), false) AS taken
    FROM lookbacks, mark, shop_orders
)
SELECT lookback_hours,
       count(*) FILTER (WHERE taken) AS taken_rows,
       count(*) FILTER (WHERE taken AND NOT differs) AS needless_rows,
       count(*) FILTER (WHERE differs AND NOT taken) AS missed_rows
FROM lookbacks LEFT JOIN judged USING (lookback_hours)
GROUP BY lookback_hours
