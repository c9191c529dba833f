-- For each amount of the order-line fact, the rows whose cent differs between 32-bit and 64-bit arithmetic.
WITH inputs AS (
    SELECT coalesce(c.cost_price, 0) AS cost, coalesce(l.price, 0) AS price, o.total_price AS total, o.discount, o.vat
    FROM shop_order_details l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_product_options s ON s.product_id = l.product_id AND s.id = l.option_id
    JOIN shop_product_collection c ON c.collection_id = p.collection_id AND c.sku = s.sku
),
amounts AS (
    SELECT 'cost_price' AS amount, cost AS exact, cost::FLOAT AS narrow FROM inputs
    UNION ALL
    SELECT 'price', price, price::FLOAT FROM inputs
    UNION ALL
    SELECT 'discount',
           CASE WHEN discount > 0 THEN price / nullif(total, 0) * discount END,
           CASE WHEN discount::FLOAT > 0 THEN (price::FLOAT / nullif(total::FLOAT, 0))::FLOAT * discount::FLOAT END
    FROM inputs
    UNION ALL
    SELECT 'vat_value',
           CASE WHEN vat > 0 THEN price / (100 + vat) * vat END,
           CASE WHEN vat::FLOAT > 0 THEN (price::FLOAT / (100 + vat::FLOAT)::FLOAT)::FLOAT * vat::FLOAT END
    FROM inputs
),
drifts AS (
    SELECT amount, abs(round(coalesce(narrow, 0)::DOUBLE * 100) - round(coalesce(exact, 0) * 100)) AS cents_off
    FROM amounts
)
SELECT amount,
       count(cents_off) AS fact_rows,
       count(*) FILTER (WHERE cents_off > 0) AS rows_off,
       coalesce(max(cents_off), 0) AS most_cents_off
FROM (SELECT unnest(['cost_price', 'price', 'discount', 'vat_value']) AS amount) LEFT JOIN drifts USING (amount)
GROUP BY amount
