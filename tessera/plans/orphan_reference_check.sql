-- Child rows whose non-null reference has no parent row.
SELECT 'user_addresses' AS table_name, address_id AS row_id, 'user_external_id' AS rule FROM user_addresses c
  WHERE user_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_external_id = c.user_external_id)
UNION ALL SELECT 'shop_orders', order_id, 'user_external_id' FROM shop_orders c
  WHERE user_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_external_id = c.user_external_id)
UNION ALL SELECT 'shop_orders', order_id, 'delivery_address_external_id' FROM shop_orders c
  WHERE delivery_address_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_addresses p WHERE p.address_external_id = c.delivery_address_external_id)
UNION ALL SELECT 'shipments', shipment_id, 'destination_address_external_id' FROM shipments c
  WHERE destination_address_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_addresses p WHERE p.address_external_id = c.destination_address_external_id)
UNION ALL SELECT 'order_items', order_item_id, 'order_external_id' FROM order_items c
  WHERE order_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_external_id = c.order_external_id)
UNION ALL SELECT 'order_status_history', history_id, 'order_external_id' FROM order_status_history c
  WHERE order_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_external_id = c.order_external_id)
UNION ALL SELECT 'shipments', shipment_id, 'order_external_id' FROM shipments c
  WHERE order_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_external_id = c.order_external_id)
UNION ALL SELECT 'order_items', order_item_id, 'product_sku' FROM order_items c
  WHERE product_sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_sku = c.product_sku)
UNION ALL SELECT 'shipments', shipment_id, 'origin_warehouse_code' FROM shipments c
  WHERE origin_warehouse_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses p WHERE p.warehouse_code = c.origin_warehouse_code)
UNION ALL SELECT 'shipments', shipment_id, 'destination_pickup_point_code' FROM shipments c
  WHERE destination_pickup_point_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pickup_points p WHERE p.pickup_point_code = c.destination_pickup_point_code)
UNION ALL SELECT 'shipment_movements', movement_id, 'shipment_external_id' FROM shipment_movements c
  WHERE shipment_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_external_id = c.shipment_external_id)
UNION ALL SELECT 'shipment_status_history', history_id, 'shipment_external_id' FROM shipment_status_history c
  WHERE shipment_external_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipments p WHERE p.shipment_external_id = c.shipment_external_id)
