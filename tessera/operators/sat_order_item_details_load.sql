-- Sat order item details: one version per parent and load time, closed by the next.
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
  AND business_key IS NOT NULL AND op <> 'd'),
v_rows AS (
  SELECT CASE WHEN order_external_id <> '' AND product_sku <> '' THEN md5(md5(order_external_id || '|order_service') || '|' || md5(product_sku || '|order_service')) END AS pk, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS VARCHAR) AS topic, quantity, unit_price, total_price, product_name_snapshot, product_category_snapshot, product_brand_snapshot, created_at, updated_at, created_by, updated_by
  FROM (SELECT order_external_id, product_sku, CAST(sum(quantity) AS INTEGER) AS quantity, arg_max(unit_price, order_item_id) AS unit_price, CAST(sum(total_price) AS DECIMAL(15,2)) AS total_price, arg_max(product_name_snapshot, order_item_id) AS product_name_snapshot, arg_max(product_category_snapshot, order_item_id) AS product_category_snapshot, arg_max(product_brand_snapshot, order_item_id) AS product_brand_snapshot, arg_max(created_at, order_item_id) AS created_at, arg_max(updated_at, order_item_id) AS updated_at, arg_max(created_by, order_item_id) AS created_by, arg_max(updated_by, order_item_id) AS updated_by FROM order_items GROUP BY order_external_id, product_sku)
  UNION ALL
  SELECT CASE WHEN business_key <> '' AND json_extract_string(body, '$.product_sku') <> '' THEN md5(md5(business_key || '|order_service') || '|' || md5(json_extract_string(body, '$.product_sku') || '|order_service')) END, load_date, 1, source_lsn, "offset", "partition", topic, TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) AS quantity, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.unit_price'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.unit_price')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.unit_price')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.unit_price')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.unit_price'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.unit_price') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS unit_price, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.total_price'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.total_price')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.total_price')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.total_price')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.total_price'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.total_price') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS total_price, json_extract_string(body, '$.product_name_snapshot') AS product_name_snapshot, json_extract_string(body, '$.product_category_snapshot') AS product_category_snapshot, json_extract_string(body, '$.product_brand_snapshot') AS product_brand_snapshot, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at, json_extract_string(body, '$.created_by') AS created_by, json_extract_string(body, '$.updated_by') AS updated_by
  FROM acc WHERE table_name = 'order_items'),
v_v AS (
  SELECT pk, load_date, first(quantity ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS quantity, first(unit_price ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS unit_price, first(total_price ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS total_price, first(product_name_snapshot ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_name_snapshot, first(product_category_snapshot ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_category_snapshot, first(product_brand_snapshot ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_brand_snapshot, first(created_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_at, first(updated_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_at, first(created_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_by, first(updated_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_by
  FROM v_rows WHERE pk IS NOT NULL AND (quantity IS NOT NULL OR unit_price IS NOT NULL OR total_price IS NOT NULL OR product_name_snapshot IS NOT NULL OR product_category_snapshot IS NOT NULL OR product_brand_snapshot IS NOT NULL OR created_at IS NOT NULL OR updated_at IS NOT NULL OR created_by IS NOT NULL OR updated_by IS NOT NULL) GROUP BY pk, load_date),
v AS (
  SELECT *, lead(load_date) OVER (PARTITION BY pk ORDER BY load_date) AS load_end_date FROM v_v)
SELECT pk AS link_order_item_key, load_date, load_end_date, 'cdc_vault_loader' AS record_source, quantity, unit_price, total_price, product_name_snapshot, product_category_snapshot, product_brand_snapshot, created_at, updated_at, created_by, updated_by
FROM v
