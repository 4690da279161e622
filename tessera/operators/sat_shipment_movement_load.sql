-- Sat shipment movement: one event per parent and event time, first record wins.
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
      FROM c),
acc AS (
SELECT topic, "partition", "offset", table_name, op, business_key, body, source_lsn,
       coalesce(make_timestamp(ms * 1000), CAST(timezone('UTC', "timestamp") AS TIMESTAMP)) AS load_date
FROM d
WHERE value IS NOT NULL AND m IS NOT NULL AND json_keys(m) <> []
  AND table_name IN ('users', 'user_addresses', 'user_status_history', 'orders', 'products', 'order_items',
                     'order_status_history', 'shipments', 'warehouses', 'pickup_points',
                     'shipment_movements', 'shipment_status_history')
  AND business_key IS NOT NULL AND op <> 'd'), rows AS (
  SELECT shipment_external_id AS k, movement_datetime AS ev, TIMESTAMP '2025-04-01 00:00:00' AS load_date, movement_id, CAST(NULL AS BIGINT) AS "offset",
         CAST(NULL AS INTEGER) AS "partition", movement_type, location_type, location_code, operator_name, notes, latitude, longitude, created_at, created_by
  FROM shipment_movements
  UNION ALL
  SELECT business_key AS k, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.movement_datetime') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.movement_datetime'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.movement_datetime'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS ev, load_date, TRY_CAST(json_extract_string(body, '$.movement_id') AS BIGINT) AS movement_id, "offset", "partition",
         json_extract_string(body, '$.movement_type') AS movement_type, json_extract_string(body, '$.location_type') AS location_type, json_extract_string(body, '$.location_code') AS location_code, json_extract_string(body, '$.operator_name') AS operator_name, json_extract_string(body, '$.notes') AS notes, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.latitude'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.latitude')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.latitude')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.latitude')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.00000001' AS DECIMAL(9,8)) AS DECIMAL(10,8)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.latitude'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.latitude') AS DECIMAL(38,18)) AS DECIMAL(10,8)) END) AS latitude, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.longitude'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.longitude')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.longitude')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.longitude')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.00000001' AS DECIMAL(9,8)) AS DECIMAL(11,8)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.longitude'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.longitude') AS DECIMAL(38,18)) AS DECIMAL(11,8)) END) AS longitude, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at, json_extract_string(body, '$.created_by') AS created_by
  FROM acc WHERE table_name = 'shipment_movements')
SELECT md5(k || '|logistics_service') AS hub_shipment_key, ev AS movement_datetime, min(load_date) AS load_date,
       'cdc_vault_loader' AS record_source,
       first(movement_type ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS movement_type, first(location_type ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS location_type, first(location_code ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS location_code, first(operator_name ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS operator_name, first(notes ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS notes, first(latitude ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS latitude, first(longitude ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS longitude, first(created_at ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS created_at, first(created_by ORDER BY load_date, movement_id NULLS FIRST, "offset" NULLS FIRST, "partition" NULLS FIRST) AS created_by
FROM rows WHERE k IS NOT NULL AND k <> '' AND ev IS NOT NULL
GROUP BY k, ev
