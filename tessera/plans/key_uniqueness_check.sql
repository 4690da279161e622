-- Business and natural keys occurring in two or more snapshot rows (NULL parts ignored).
SELECT 'users.user_external_id' AS key_name, user_external_id AS key_value, count(*) AS occurrences
  FROM users WHERE user_external_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'user_addresses.address_external_id', address_external_id, count(*)
  FROM user_addresses WHERE address_external_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products.product_sku', product_sku, count(*)
  FROM products WHERE product_sku IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shop_orders.order_external_id', order_external_id, count(*)
  FROM shop_orders WHERE order_external_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shop_orders.order_number', order_number, count(*)
  FROM shop_orders WHERE order_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shipments.shipment_external_id', shipment_external_id, count(*)
  FROM shipments WHERE shipment_external_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shipments.tracking_number', tracking_number, count(*)
  FROM shipments WHERE tracking_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'warehouses.warehouse_code', warehouse_code, count(*)
  FROM warehouses WHERE warehouse_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'pickup_points.pickup_point_code', pickup_point_code, count(*)
  FROM pickup_points WHERE pickup_point_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items.(order_external_id,product_sku)', order_external_id || '|' || product_sku, count(*)
  FROM order_items WHERE order_external_id IS NOT NULL AND product_sku IS NOT NULL
  GROUP BY order_external_id, product_sku HAVING count(*) > 1
UNION ALL SELECT 'order_status_history.(order_external_id,changed_at)',
       order_external_id || '|' || CAST(changed_at AS VARCHAR), count(*)
  FROM order_status_history WHERE order_external_id IS NOT NULL AND changed_at IS NOT NULL
  GROUP BY order_external_id, changed_at HAVING count(*) > 1
UNION ALL SELECT 'shipment_movements.(shipment_external_id,movement_datetime)',
       shipment_external_id || '|' || CAST(movement_datetime AS VARCHAR), count(*)
  FROM shipment_movements WHERE shipment_external_id IS NOT NULL AND movement_datetime IS NOT NULL
  GROUP BY shipment_external_id, movement_datetime HAVING count(*) > 1
UNION ALL SELECT 'shipment_status_history.(shipment_external_id,changed_at)',
       shipment_external_id || '|' || CAST(changed_at AS VARCHAR), count(*)
  FROM shipment_status_history WHERE shipment_external_id IS NOT NULL AND changed_at IS NOT NULL
  GROUP BY shipment_external_id, changed_at HAVING count(*) > 1
