-- A profile of each column of the orders.
WITH profile AS (
    SELECT 'order_id', count(*), count(*) - count(order_id), count(DISTINCT order_id),
           count(*) FILTER (WHERE order_id = 0), count(*) FILTER (WHERE order_id < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'user_id', count(*), count(*) - count(user_id), count(DISTINCT user_id),
           count(*) FILTER (WHERE user_id = 0), count(*) FILTER (WHERE user_id < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'total_price', count(*), count(*) - count(total_price), count(DISTINCT total_price),
           count(*) FILTER (WHERE total_price = 0), count(*) FILTER (WHERE total_price < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'discountcode', count(*), count(*) - count(discountcode), count(DISTINCT discountcode),
           NULL, NULL, count(*) FILTER (WHERE discountcode = ''), max(strlen(discountcode))
    FROM shop_orders
    UNION ALL
    SELECT 'delivery_method', count(*), count(*) - count(delivery_method), count(DISTINCT delivery_method),
           NULL, NULL, count(*) FILTER (WHERE delivery_method = ''), max(strlen(delivery_method))
    FROM shop_orders
    UNION ALL
    SELECT 'delivery_price', count(*), count(*) - count(delivery_price), count(DISTINCT delivery_price),
           count(*) FILTER (WHERE delivery_price = 0), count(*) FILTER (WHERE delivery_price < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'vendortxcode', count(*), count(*) - count(vendortxcode), count(DISTINCT vendortxcode),
           NULL, NULL, count(*) FILTER (WHERE vendortxcode = ''), max(strlen(vendortxcode))
    FROM shop_orders
    UNION ALL
    SELECT 'order_progress_id', count(*), count(*) - count(order_progress_id), count(DISTINCT order_progress_id),
           count(*) FILTER (WHERE order_progress_id = 0), count(*) FILTER (WHERE order_progress_id < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'discount', count(*), count(*) - count(discount), count(DISTINCT discount),
           count(*) FILTER (WHERE discount = 0), count(*) FILTER (WHERE discount < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'vat', count(*), count(*) - count(vat), count(DISTINCT vat),
           count(*) FILTER (WHERE vat = 0), count(*) FILTER (WHERE vat < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'vat_value', count(*), count(*) - count(vat_value), count(DISTINCT vat_value),
           count(*) FILTER (WHERE vat_value = 0), count(*) FILTER (WHERE vat_value < 0), NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'added', count(*), count(*) - count(added), count(DISTINCT added),
           NULL, NULL, NULL, NULL
    FROM shop_orders
    UNION ALL
    SELECT 'updated_at', count(*), count(*) - count(updated_at), count(DISTINCT updated_at),
           NULL, NULL, NULL, NULL
    FROM shop_orders
)
SELECT *
FROM profile AS p(column_name, row_count, null_count, distinct_count, zero_count, negative_count, empty_count, max_bytes)
