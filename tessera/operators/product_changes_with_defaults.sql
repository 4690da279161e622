-- Accepted non-delete product changes, typed, with service defaults for absent keys.
WITH ev AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
            FROM change_events),
j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                     THEN value::JSON END AS m FROM ev),
b AS (SELECT *,
        CASE WHEN json_exists(m, '$.after') THEN
             CASE WHEN json_type(m -> '$.after') = 'OBJECT' THEN m -> '$.after' END
             ELSE m END AS body,
        CASE WHEN json_type(m -> '$.before') = 'OBJECT' THEN m -> '$.before' END AS bef,
        coalesce(m ->> '$.source.table', split_part(topic, '.', 3)) AS t0
      FROM j),
c AS (SELECT *, NULLIF(t0, '') AS table_name,
        CASE NULLIF(t0, '')
          WHEN 'users' THEN 'user_external_id' WHEN 'user_addresses' THEN 'address_external_id'
          WHEN 'user_status_history' THEN 'user_external_id' WHEN 'orders' THEN 'order_external_id'
          WHEN 'products' THEN 'product_sku' WHEN 'order_items' THEN 'order_external_id'
          WHEN 'order_status_history' THEN 'order_external_id' WHEN 'shipments' THEN 'shipment_external_id'
          WHEN 'warehouses' THEN 'warehouse_code' WHEN 'pickup_points' THEN 'pickup_point_code'
          WHEN 'shipment_movements' THEN 'shipment_external_id'
          WHEN 'shipment_status_history' THEN 'shipment_external_id' END AS key_col
      FROM b),
d AS (SELECT *,
        coalesce(NULLIF(json_extract_string(body, '$."' || key_col || '"'), ''),
                 NULLIF(json_extract_string(bef, '$."' || key_col || '"'), '')) AS business_key,
        coalesce(m ->> '$.__op', m ->> '$.op',
                 CASE WHEN json_exists(m, '$.before') AND json_exists(m, '$.after') THEN 'u'
                      WHEN json_exists(m, '$.before') THEN 'd' ELSE 'c' END) AS op,
        coalesce(TRY_CAST(m ->> '$.__source_ts_ms' AS BIGINT), TRY_CAST(m ->> '$.source.ts_ms' AS BIGINT)) AS ms,
        coalesce(TRY_CAST(m ->> '$.__source_lsn' AS BIGINT), TRY_CAST(m ->> '$.source.lsn' AS BIGINT)) AS source_lsn
      FROM c)
SELECT topic, "partition", "offset", business_key AS product_sku,
       coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.price'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.price')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.price')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.price')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.price'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.price') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS price, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(8,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.dimensions_length_cm'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.dimensions_length_cm') AS DECIMAL(38,18)) AS DECIMAL(8,2)) END) AS dimensions_length_cm,
       CASE WHEN json_exists(body, '$.currency') THEN json_extract_string(body, '$.currency') ELSE 'USD' END AS currency,
       CASE WHEN json_exists(body, '$.is_active') THEN TRY_CAST(json_extract_string(body, '$.is_active') AS BOOLEAN) ELSE TRUE END AS is_active,
       CASE WHEN json_exists(body, '$.is_current') THEN TRY_CAST(json_extract_string(body, '$.is_current') AS BOOLEAN) ELSE TRUE END AS is_current,
       coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at
FROM d WHERE value IS NOT NULL AND m IS NOT NULL AND json_keys(m) <> []
  AND table_name IN ('users', 'user_addresses', 'user_status_history', 'orders', 'products', 'order_items',
                     'order_status_history', 'shipments', 'warehouses', 'pickup_points',
                     'shipment_movements', 'shipment_status_history')
  AND business_key IS NOT NULL AND table_name = 'products' AND op <> 'd'
