-- The holes between the loaded order ids, and the source rows in each.
WITH gaps AS (
    SELECT order_id + 1 AS gap_start, next_id - 1 AS gap_end
    FROM (SELECT order_id, lead(order_id) OVER (ORDER BY order_id) AS next_id FROM prior_orders)
    WHERE next_id - 1 > order_id
)
SELECT gap_start, gap_end, count(s.order_id) AS source_rows
FROM gaps LEFT JOIN shop_orders s ON s.order_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
