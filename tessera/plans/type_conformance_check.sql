-- Values not of their declared textual type: UUIDs, currency codes, IP addresses.
SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'address_external_id' AS rule FROM user_addresses
  WHERE address_external_id IS NOT NULL AND NOT regexp_full_match(address_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'user_addresses' AS table_name, CAST(address_id AS BIGINT) AS row_id, 'user_external_id' AS rule FROM user_addresses
  WHERE user_external_id IS NOT NULL AND NOT regexp_full_match(user_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'order_external_id' AS rule FROM shop_orders
  WHERE order_external_id IS NOT NULL AND NOT regexp_full_match(order_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'user_external_id' AS rule FROM shop_orders
  WHERE user_external_id IS NOT NULL AND NOT regexp_full_match(user_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'delivery_address_external_id' AS rule FROM shop_orders
  WHERE delivery_address_external_id IS NOT NULL AND NOT regexp_full_match(delivery_address_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_id, 'order_external_id' AS rule FROM order_items
  WHERE order_external_id IS NOT NULL AND NOT regexp_full_match(order_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'order_status_history' AS table_name, CAST(history_id AS BIGINT) AS row_id, 'order_external_id' AS rule FROM order_status_history
  WHERE order_external_id IS NOT NULL AND NOT regexp_full_match(order_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'shipment_external_id' AS rule FROM shipments
  WHERE shipment_external_id IS NOT NULL AND NOT regexp_full_match(shipment_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'order_external_id' AS rule FROM shipments
  WHERE order_external_id IS NOT NULL AND NOT regexp_full_match(order_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shipments' AS table_name, CAST(shipment_id AS BIGINT) AS row_id, 'destination_address_external_id' AS rule FROM shipments
  WHERE destination_address_external_id IS NOT NULL AND NOT regexp_full_match(destination_address_external_id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_id, 'currency' AS rule FROM shop_orders
  WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '^[A-Z]{3}$')
UNION ALL SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'currency' AS rule FROM products
  WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '^[A-Z]{3}$')
UNION ALL SELECT 'order_status_history', CAST(history_id AS BIGINT), 'ip_address' FROM order_status_history
  WHERE ip_address IS NOT NULL AND NOT regexp_full_match(ip_address, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$')
    AND NOT regexp_full_match(ip_address, '^(([0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|([0-9a-fA-F]{1,4}:){1,7}:|([0-9a-fA-F]{1,4}:){1,6}:[0-9a-fA-F]{1,4}|([0-9a-fA-F]{1,4}:){1,5}(:[0-9a-fA-F]{1,4}){1,2}|([0-9a-fA-F]{1,4}:){1,4}(:[0-9a-fA-F]{1,4}){1,3}|([0-9a-fA-F]{1,4}:){1,3}(:[0-9a-fA-F]{1,4}){1,4}|([0-9a-fA-F]{1,4}:){1,2}(:[0-9a-fA-F]{1,4}){1,5}|[0-9a-fA-F]{1,4}:(:[0-9a-fA-F]{1,4}){1,6}|:((:[0-9a-fA-F]{1,4}){1,7}|:)|([0-9a-fA-F]{1,4}:){6}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}|::((ffff|FFFF)(:0{1,4})?:)?(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}|([0-9a-fA-F]{1,4}:){1,5}:(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3})$')
