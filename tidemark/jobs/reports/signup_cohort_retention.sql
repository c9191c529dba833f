-- The share of each month's sign-ups that orders in each later month.
WITH members AS (
    SELECT user_id, date_trunc('month', created)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM shop_users
    WHERE created IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, added)::INTEGER AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN shop_orders USING (user_id)
WHERE added >= cohort_month
GROUP BY cohort_month, months_since, cohort_users
