-- The codes that have no label. Only an ASCII value can equal a code once its case is ignored.
WITH codes AS (
    SELECT 'gender' AS field_name, gender AS raw_value FROM shop_users
    UNION ALL
    SELECT 'payment_method', left(vendortxcode, 2) FROM shop_orders
),
labels AS (
    SELECT *
    FROM (VALUES ('gender', 'm', 'male'), ('gender', 'f', 'female'),
                 ('payment_method', 'AM', 'Amazon'), ('payment_method', 'PP', 'PayPal'),
                 ('payment_method', 'OO', 'Ogone'), ('payment_method', 'AY', 'Adyen')) AS t(field_name, code, label)
)
SELECT c.field_name, c.raw_value, count(*) AS row_count, near.label AS near_label
FROM codes c
ANTI JOIN labels exact ON exact.field_name = c.field_name AND exact.code = c.raw_value
LEFT JOIN labels near ON near.field_name = c.field_name AND upper(near.code) = upper(trim(c.raw_value, ' '))
                     AND strlen(c.raw_value) = length(c.raw_value)
GROUP BY ALL
