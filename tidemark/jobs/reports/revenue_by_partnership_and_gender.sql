-- Orders, buyers and revenue at four levels of partner and gender.
WITH labelled AS (
    SELECT o.user_id, o.total_price, u.partnership,
           CASE u.gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender
    FROM shop_orders o LEFT JOIN shop_users u USING (user_id)
)
SELECT ['both', 'partnership', 'gender', 'total'][1 + grouping(partnership, gender)] AS grouped_by, partnership, gender,
       count(*) AS order_count, count(DISTINCT user_id) AS buyer_count, coalesce(sum(total_price), 0) AS revenue
FROM labelled
GROUP BY CUBE (partnership, gender)
HAVING count(*) > 0
