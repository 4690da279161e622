-- Rows breaking the service range checks (NULL passes).
SELECT 'order_items' AS table_name, order_item_id AS row_id, 'range:quantity' AS rule FROM order_items WHERE quantity <= 0
UNION ALL SELECT 'order_items', order_item_id, 'range:unit_price' FROM order_items WHERE unit_price < 0
UNION ALL SELECT 'order_items', order_item_id, 'range:total_price' FROM order_items WHERE total_price < 0
UNION ALL SELECT 'shipments', shipment_id, 'range:weight_grams' FROM shipments WHERE weight_grams <= 0
UNION ALL SELECT 'shipments', shipment_id, 'range:volume_cubic_cm' FROM shipments WHERE volume_cubic_cm <= 0
UNION ALL SELECT 'shipments', shipment_id, 'range:package_count' FROM shipments WHERE package_count <= 0
UNION ALL SELECT 'warehouses', warehouse_id, 'range:max_capacity_cubic_meters' FROM warehouses WHERE max_capacity_cubic_meters <= 0
UNION ALL SELECT 'pickup_points', pickup_point_id, 'range:max_capacity_packages' FROM pickup_points WHERE max_capacity_packages <= 0
