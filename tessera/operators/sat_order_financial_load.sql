-- Sat order financial: one version per parent and load time, closed by the next.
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
  SELECT CASE WHEN order_external_id <> '' THEN md5(order_external_id || '|order_service') END AS pk, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS VARCHAR) AS topic, subtotal, tax_amount, shipping_cost, discount_amount, total_amount, currency, effective_from, effective_to, is_current
  FROM (SELECT * FROM shop_orders)
  UNION ALL
  SELECT CASE WHEN business_key <> '' THEN md5(business_key || '|order_service') END, load_date, 1, source_lsn, "offset", "partition", topic, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.subtotal'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.subtotal')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.subtotal')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.subtotal')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.subtotal'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.subtotal') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS subtotal, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.tax_amount'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.tax_amount')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.tax_amount')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.tax_amount')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.tax_amount'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.tax_amount') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS tax_amount, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.shipping_cost'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.shipping_cost')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.shipping_cost')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.shipping_cost')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.shipping_cost'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.shipping_cost') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS shipping_cost, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.discount_amount'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.discount_amount')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.discount_amount')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.discount_amount')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.discount_amount'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.discount_amount') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS discount_amount, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.total_amount'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.total_amount')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.total_amount')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.total_amount')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.total_amount'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.total_amount') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS total_amount, json_extract_string(body, '$.currency') AS currency, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_from') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_from'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_from'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_from, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_to') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_to'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_to'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_to, TRY_CAST(json_extract_string(body, '$.is_current') AS BOOLEAN) AS is_current
  FROM acc WHERE table_name = 'orders'),
v_v AS (
  SELECT pk, load_date, first(subtotal ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS subtotal, first(tax_amount ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS tax_amount, first(shipping_cost ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS shipping_cost, first(discount_amount ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS discount_amount, first(total_amount ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS total_amount, first(currency ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS currency, first(effective_from ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_from, first(effective_to ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_to, first(is_current ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_current
  FROM v_rows WHERE pk IS NOT NULL AND (subtotal IS NOT NULL OR tax_amount IS NOT NULL OR shipping_cost IS NOT NULL OR discount_amount IS NOT NULL OR total_amount IS NOT NULL OR currency IS NOT NULL OR effective_from IS NOT NULL OR effective_to IS NOT NULL OR is_current IS NOT NULL) GROUP BY pk, load_date),
v AS (
  SELECT *, lead(load_date) OVER (PARTITION BY pk ORDER BY load_date) AS load_end_date FROM v_v)
SELECT pk AS hub_order_key, load_date, load_end_date, 'cdc_vault_loader' AS record_source, subtotal, tax_amount, shipping_cost, discount_amount, total_amount, currency, effective_from, effective_to, is_current
FROM v
