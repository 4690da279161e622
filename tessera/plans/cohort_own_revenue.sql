-- Revenue each cohort's own members bring inside [2024-01-01, 2025-01-01).
WITH f AS (SELECT user_external_id AS u, min(order_date) AS first_d FROM shop_orders
           WHERE user_external_id IS NOT NULL GROUP BY 1),
c AS (SELECT u, CAST(date_trunc('month', first_d) AS DATE) AS cohort_month FROM f
      WHERE first_d >= TIMESTAMP '2024-01-01' AND first_d < TIMESTAMP '2025-01-01'),
w AS (SELECT user_external_id AS u, total_amount FROM shop_orders
      WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01')
SELECT cohort_month, count(DISTINCT c.u) AS cohort_size,
       CAST(sum(w.total_amount) AS DECIMAL(25,2)) AS own_revenue,
       CAST(round(sum(w.total_amount) / count(DISTINCT c.u), 2) AS DECIMAL(25,2)) AS own_revenue_per_customer
FROM c LEFT JOIN w USING (u) GROUP BY cohort_month
