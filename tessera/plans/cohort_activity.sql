-- Active users per first-order cohort and month offset, window [2024-01-01, 2025-01-01).
WITH f AS (SELECT user_external_id AS u, min(order_date) AS first_d FROM shop_orders
           WHERE user_external_id IS NOT NULL GROUP BY 1),
c AS (SELECT u, CAST(date_trunc('month', first_d) AS DATE) AS cm FROM f
      WHERE first_d >= TIMESTAMP '2024-01-01' AND first_d < TIMESTAMP '2025-01-01'),
um AS (SELECT DISTINCT user_external_id AS u, CAST(date_trunc('month', order_date) AS DATE) AS m
       FROM shop_orders
       WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01')
SELECT c.cm AS cohort_month, CAST(date_diff('month', c.cm, um.m) AS INT) AS month_offset,
       count(*) AS active_users
FROM um JOIN c USING (u) GROUP BY 1, 2
