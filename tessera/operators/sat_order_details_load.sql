-- Order details history: one version per order and load time, closed by the next.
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
  AND business_key IS NOT NULL AND op <> 'd')
, rows AS (
  SELECT order_external_id AS k, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         'postgres-master-order.public.orders' AS topic, order_number, order_date, status, delivery_type, expected_delivery_date, actual_delivery_date, payment_method, payment_status, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
  FROM shop_orders
  UNION ALL
  SELECT business_key, load_date, 1, source_lsn, "offset", "partition", topic,
         json_extract_string(body, '$.order_number') AS order_number,
         coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.order_date') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.order_date'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS order_date,
         json_extract_string(body, '$.status') AS status,
         json_extract_string(body, '$.delivery_type') AS delivery_type,
         CAST(DATE '1970-01-01' + TRY_CAST(json_extract_string(body, '$.expected_delivery_date') AS INTEGER) AS DATE) AS expected_delivery_date,
         CAST(DATE '1970-01-01' + TRY_CAST(json_extract_string(body, '$.actual_delivery_date') AS INTEGER) AS DATE) AS actual_delivery_date,
         json_extract_string(body, '$.payment_method') AS payment_method,
         json_extract_string(body, '$.payment_status') AS payment_status,
         coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_from') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_from'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_from'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_from,
         coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_to') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_to'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_to'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_to,
         TRY_CAST(json_extract_string(body, '$.is_current') AS BOOLEAN) AS is_current,
         coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at,
         coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at,
         json_extract_string(body, '$.created_by') AS created_by,
         json_extract_string(body, '$.updated_by') AS updated_by
  FROM acc WHERE table_name = 'orders'),
v AS (
  SELECT md5(k || '|order_service') AS hub_order_key, load_date,
       first(order_number ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS order_number,
       first(order_date ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS order_date,
       first(status ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS status,
       first(delivery_type ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS delivery_type,
       first(expected_delivery_date ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS expected_delivery_date,
       first(actual_delivery_date ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS actual_delivery_date,
       first(payment_method ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS payment_method,
       first(payment_status ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS payment_status,
       first(effective_from ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_from,
       first(effective_to ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_to,
       first(is_current ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_current,
       first(created_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_at,
       first(updated_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_at,
       first(created_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_by,
       first(updated_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_by
  FROM rows WHERE k IS NOT NULL AND k <> '' AND (order_number IS NOT NULL OR order_date IS NOT NULL OR status IS NOT NULL OR delivery_type IS NOT NULL OR expected_delivery_date IS NOT NULL OR actual_delivery_date IS NOT NULL OR payment_method IS NOT NULL OR payment_status IS NOT NULL OR effective_from IS NOT NULL OR effective_to IS NOT NULL OR is_current IS NOT NULL OR created_at IS NOT NULL OR updated_at IS NOT NULL OR created_by IS NOT NULL OR updated_by IS NOT NULL)
  GROUP BY k, load_date)
SELECT hub_order_key, load_date,
       lead(load_date) OVER (PARTITION BY hub_order_key ORDER BY load_date) AS load_end_date,
       'cdc_vault_loader' AS record_source, order_number, order_date, status, delivery_type, expected_delivery_date, actual_delivery_date, payment_method, payment_status, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM v
