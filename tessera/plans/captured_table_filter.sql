-- Messages of the captured service tables, each (topic, partition, offset) once.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
FROM change_events
WHERE topic IN (
  'postgres-master.public.users', 'postgres-master.public.user_addresses',
  'postgres-master.public.user_status_history',
  'postgres-master-order.public.orders', 'postgres-master-order.public.products',
  'postgres-master-order.public.order_items', 'postgres-master-order.public.order_status_history',
  'postgres-master-logistics.public.shipments', 'postgres-master-logistics.public.warehouses',
  'postgres-master-logistics.public.pickup_points', 'postgres-master-logistics.public.shipment_movements',
  'postgres-master-logistics.public.shipment_status_history')
