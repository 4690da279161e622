-- Calendar-month revenue for months that are cohort months, window [2024-01-01, 2025-01-01).
WITH f AS (SELECT user_external_id AS u, min(order_date) AS first_d FROM shop_orders
           WHERE user_external_id IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', first_d) AS DATE) AS month, count(*) AS cohort_size FROM f
      WHERE first_d >= TIMESTAMP '2024-01-01' AND first_d < TIMESTAMP '2025-01-01' GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(total_amount) AS revenue
      FROM shop_orders
      WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT month, CAST(revenue AS DECIMAL(25,2)) AS revenue, cohort_size,
       CAST(round(revenue / cohort_size, 2) AS DECIMAL(25,2)) AS revenue_per_customer
FROM r JOIN s USING (month)
