-- One row per user and month from the first-order month through 2025-03-01.
WITH f AS (SELECT user_external_id AS u, CAST(date_trunc('month', min(order_date)) AS DATE) AS first_m
           FROM shop_orders WHERE user_external_id IS NOT NULL GROUP BY 1),
spine AS (SELECT u, first_m, CAST(m AS DATE) AS month
          FROM f, generate_series(first_m, DATE '2025-03-01', INTERVAL 1 MONTH) AS g(m)
          WHERE first_m <= DATE '2025-03-01'),
agg AS (SELECT user_external_id AS u, CAST(date_trunc('month', order_date) AS DATE) AS month,
               count(*) AS n, sum(total_amount) AS amt
        FROM shop_orders GROUP BY 1, 2)
SELECT spine.u AS user_external_id, spine.month,
       CAST(date_diff('month', first_m, spine.month) AS INT) AS month_offset,
       coalesce(n, 0) AS orders, CAST(coalesce(amt, 0) AS DECIMAL(25,2)) AS amount
FROM spine LEFT JOIN agg USING (u, month)
