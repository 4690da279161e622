-- Every NULL in a column the service declares required.
SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:user_id' AS rule FROM users WHERE user_id IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:user_external_id' AS rule FROM users WHERE user_external_id IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:email' AS rule FROM users WHERE email IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:first_name' AS rule FROM users WHERE first_name IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:last_name' AS rule FROM users WHERE last_name IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:registration_date' AS rule FROM users WHERE registration_date IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:status' AS rule FROM users WHERE status IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM users WHERE effective_from IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM users WHERE is_current IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM users WHERE created_at IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM users WHERE updated_at IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM users WHERE created_by IS NULL
UNION ALL SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM users WHERE updated_by IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:address_id' AS rule FROM user_addresses WHERE address_id IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:address_external_id' AS rule FROM user_addresses WHERE address_external_id IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:user_external_id' AS rule FROM user_addresses WHERE user_external_id IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:address_type' AS rule FROM user_addresses WHERE address_type IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:country' AS rule FROM user_addresses WHERE country IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:city' AS rule FROM user_addresses WHERE city IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:street_address' AS rule FROM user_addresses WHERE street_address IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:is_default' AS rule FROM user_addresses WHERE is_default IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM user_addresses WHERE effective_from IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM user_addresses WHERE is_current IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM user_addresses WHERE created_at IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM user_addresses WHERE updated_at IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM user_addresses WHERE created_by IS NULL
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM user_addresses WHERE updated_by IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:order_id' AS rule FROM shop_orders WHERE order_id IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:order_external_id' AS rule FROM shop_orders WHERE order_external_id IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:user_external_id' AS rule FROM shop_orders WHERE user_external_id IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:order_number' AS rule FROM shop_orders WHERE order_number IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:order_date' AS rule FROM shop_orders WHERE order_date IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:status' AS rule FROM shop_orders WHERE status IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:subtotal' AS rule FROM shop_orders WHERE subtotal IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:tax_amount' AS rule FROM shop_orders WHERE tax_amount IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:shipping_cost' AS rule FROM shop_orders WHERE shipping_cost IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:discount_amount' AS rule FROM shop_orders WHERE discount_amount IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:total_amount' AS rule FROM shop_orders WHERE total_amount IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:currency' AS rule FROM shop_orders WHERE currency IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:delivery_address_external_id' AS rule FROM shop_orders WHERE delivery_address_external_id IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:delivery_type' AS rule FROM shop_orders WHERE delivery_type IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:payment_method' AS rule FROM shop_orders WHERE payment_method IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:payment_status' AS rule FROM shop_orders WHERE payment_status IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM shop_orders WHERE effective_from IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM shop_orders WHERE is_current IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM shop_orders WHERE created_at IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM shop_orders WHERE updated_at IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM shop_orders WHERE created_by IS NULL
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM shop_orders WHERE updated_by IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:product_id' AS rule FROM products WHERE product_id IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:product_sku' AS rule FROM products WHERE product_sku IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:product_name' AS rule FROM products WHERE product_name IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:category' AS rule FROM products WHERE category IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:brand' AS rule FROM products WHERE brand IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:price' AS rule FROM products WHERE price IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:currency' AS rule FROM products WHERE currency IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:is_active' AS rule FROM products WHERE is_active IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM products WHERE effective_from IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM products WHERE is_current IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM products WHERE created_at IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM products WHERE updated_at IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM products WHERE created_by IS NULL
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM products WHERE updated_by IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:order_item_id' AS rule FROM order_items WHERE order_item_id IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:order_external_id' AS rule FROM order_items WHERE order_external_id IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:product_sku' AS rule FROM order_items WHERE product_sku IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:quantity' AS rule FROM order_items WHERE quantity IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:unit_price' AS rule FROM order_items WHERE unit_price IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:total_price' AS rule FROM order_items WHERE total_price IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:product_name_snapshot' AS rule FROM order_items WHERE product_name_snapshot IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:product_category_snapshot' AS rule FROM order_items WHERE product_category_snapshot IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:product_brand_snapshot' AS rule FROM order_items WHERE product_brand_snapshot IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM order_items WHERE created_at IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM order_items WHERE updated_at IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM order_items WHERE created_by IS NULL
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM order_items WHERE updated_by IS NULL
UNION ALL SELECT 'order_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:history_id' AS rule FROM order_status_history WHERE history_id IS NULL
UNION ALL SELECT 'order_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:order_external_id' AS rule FROM order_status_history WHERE order_external_id IS NULL
UNION ALL SELECT 'order_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:new_status' AS rule FROM order_status_history WHERE new_status IS NULL
UNION ALL SELECT 'order_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:changed_at' AS rule FROM order_status_history WHERE changed_at IS NULL
UNION ALL SELECT 'order_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:changed_by' AS rule FROM order_status_history WHERE changed_by IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:shipment_id' AS rule FROM shipments WHERE shipment_id IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:shipment_external_id' AS rule FROM shipments WHERE shipment_external_id IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:order_external_id' AS rule FROM shipments WHERE order_external_id IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:tracking_number' AS rule FROM shipments WHERE tracking_number IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:status' AS rule FROM shipments WHERE status IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:package_count' AS rule FROM shipments WHERE package_count IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:origin_warehouse_code' AS rule FROM shipments WHERE origin_warehouse_code IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:destination_type' AS rule FROM shipments WHERE destination_type IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:created_date' AS rule FROM shipments WHERE created_date IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:recipient_name' AS rule FROM shipments WHERE recipient_name IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM shipments WHERE effective_from IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM shipments WHERE is_current IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM shipments WHERE created_at IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM shipments WHERE updated_at IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM shipments WHERE created_by IS NULL
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM shipments WHERE updated_by IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:warehouse_id' AS rule FROM warehouses WHERE warehouse_id IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:warehouse_code' AS rule FROM warehouses WHERE warehouse_code IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:warehouse_name' AS rule FROM warehouses WHERE warehouse_name IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:warehouse_type' AS rule FROM warehouses WHERE warehouse_type IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:country' AS rule FROM warehouses WHERE country IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:city' AS rule FROM warehouses WHERE city IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:street_address' AS rule FROM warehouses WHERE street_address IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:is_active' AS rule FROM warehouses WHERE is_active IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM warehouses WHERE effective_from IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM warehouses WHERE is_current IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM warehouses WHERE created_at IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM warehouses WHERE updated_at IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM warehouses WHERE created_by IS NULL
UNION ALL SELECT 'warehouses' AS table_name, CAST(warehouse_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM warehouses WHERE updated_by IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:pickup_point_id' AS rule FROM pickup_points WHERE pickup_point_id IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:pickup_point_code' AS rule FROM pickup_points WHERE pickup_point_code IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:pickup_point_name' AS rule FROM pickup_points WHERE pickup_point_name IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:pickup_point_type' AS rule FROM pickup_points WHERE pickup_point_type IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:country' AS rule FROM pickup_points WHERE country IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:city' AS rule FROM pickup_points WHERE city IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:street_address' AS rule FROM pickup_points WHERE street_address IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:is_active' AS rule FROM pickup_points WHERE is_active IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:effective_from' AS rule FROM pickup_points WHERE effective_from IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:is_current' AS rule FROM pickup_points WHERE is_current IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM pickup_points WHERE created_at IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:updated_at' AS rule FROM pickup_points WHERE updated_at IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM pickup_points WHERE created_by IS NULL
UNION ALL SELECT 'pickup_points' AS table_name, CAST(pickup_point_id AS BIGINT) AS row_id, 'required:updated_by' AS rule FROM pickup_points WHERE updated_by IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:movement_id' AS rule FROM shipment_movements WHERE movement_id IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:shipment_external_id' AS rule FROM shipment_movements WHERE shipment_external_id IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:movement_type' AS rule FROM shipment_movements WHERE movement_type IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:location_type' AS rule FROM shipment_movements WHERE location_type IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:location_code' AS rule FROM shipment_movements WHERE location_code IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:movement_datetime' AS rule FROM shipment_movements WHERE movement_datetime IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:created_at' AS rule FROM shipment_movements WHERE created_at IS NULL
UNION ALL SELECT 'shipment_movements' AS table_name, CAST(movement_id AS BIGINT) AS row_id, 'required:created_by' AS rule FROM shipment_movements WHERE created_by IS NULL
UNION ALL SELECT 'shipment_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:history_id' AS rule FROM shipment_status_history WHERE history_id IS NULL
UNION ALL SELECT 'shipment_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:shipment_external_id' AS rule FROM shipment_status_history WHERE shipment_external_id IS NULL
UNION ALL SELECT 'shipment_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:new_status' AS rule FROM shipment_status_history WHERE new_status IS NULL
UNION ALL SELECT 'shipment_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:changed_at' AS rule FROM shipment_status_history WHERE changed_at IS NULL
UNION ALL SELECT 'shipment_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:changed_by' AS rule FROM shipment_status_history WHERE changed_by IS NULL
UNION ALL SELECT 'shipment_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'required:customer_notified' AS rule FROM shipment_status_history WHERE customer_notified IS NULL
