-- Every ordering user with their first order, its month and the size of that cohort.
WITH f AS (SELECT user_external_id, min(order_date) AS first_order_date FROM shop_orders
           WHERE user_external_id IS NOT NULL GROUP BY 1)
SELECT user_external_id, first_order_date,
       CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month,
       count(*) OVER (PARTITION BY date_trunc('month', first_order_date)) AS cohort_size
FROM f
