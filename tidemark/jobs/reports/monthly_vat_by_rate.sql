-- The VAT in the lines' prices and the shop's own figure, per month and rate.
WITH rated AS (
    SELECT order_id, vat_value, date_trunc('month', added)::DATE AS order_month,
           CASE WHEN vat > 0 THEN vat ELSE 0 END AS vat_rate
    FROM shop_orders
),
per_order AS (
    SELECT rated.*, sum(price) AS gross, sum(price / (100 + vat_rate) * vat_rate) AS line_vat
    FROM rated LEFT JOIN shop_order_details USING (order_id)
    GROUP BY ALL
)
SELECT order_month, vat_rate, count(*) AS order_count, coalesce(sum(gross), 0) AS gross,
       coalesce(sum(line_vat), 0) AS line_vat, coalesce(sum(vat_value), 0) AS stored_vat
FROM per_order
GROUP BY ALL
