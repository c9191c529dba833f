-- The pairs of products in at least three baskets, from all pairs of every basket.
WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM shop_order_details SEMI JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       together::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (baskets_a::DOUBLE * baskets_b) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING together >= 3
