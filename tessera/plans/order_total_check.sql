-- Orders whose stored total or expected delivery differs from the derived values.
SELECT order_id, total_amount, derived_total, expected_delivery_date, derived_expected_delivery
FROM (SELECT order_id, total_amount,
             CAST(round(subtotal + tax_amount + shipping_cost - discount_amount, 2) AS DECIMAL(18,2)) AS derived_total,
             expected_delivery_date,
             CAST(CAST(order_date AS DATE) + INTERVAL 3 DAY AS DATE) AS derived_expected_delivery
      FROM shop_orders)
WHERE total_amount IS DISTINCT FROM derived_total
   OR expected_delivery_date IS DISTINCT FROM derived_expected_delivery
