-- Shipments whose destination fields contradict their destination type.
SELECT shipment_id, destination_type FROM shipments
WHERE (destination_type = 'pickup_point'
       AND NOT (destination_pickup_point_code IS NOT NULL AND destination_address_external_id IS NULL))
   OR (destination_type = 'address'
       AND NOT (destination_address_external_id IS NOT NULL AND destination_pickup_point_code IS NULL))
