-- Each product with all products that chains of shared stock codes reach from it.
WITH RECURSIVE codes AS (
    SELECT DISTINCT product_id, sku
    FROM shop_product_options
    WHERE sku <> '' AND product_id IN (SELECT id FROM shop_products)
),
links AS (
    SELECT DISTINCT a.product_id AS one, b.product_id AS other
    FROM codes a JOIN codes b USING (sku)
),
reached AS (
    SELECT id AS product_id, id AS member FROM shop_products
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = member
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size
FROM reached
GROUP BY product_id
