-- Purchase mart from the vault built out of snapshot rows and the change stream.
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
items_rows AS (
  SELECT CASE WHEN order_external_id <> '' AND product_sku <> '' THEN md5(md5(order_external_id || '|order_service') || '|' || md5(product_sku || '|order_service')) END AS pk, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS VARCHAR) AS topic, quantity, unit_price, total_price, product_name_snapshot, product_category_snapshot, product_brand_snapshot, created_at, updated_at, created_by, updated_by
  FROM (SELECT order_external_id, product_sku, CAST(sum(quantity) AS INTEGER) AS quantity, arg_max(unit_price, order_item_id) AS unit_price, CAST(sum(total_price) AS DECIMAL(15,2)) AS total_price, arg_max(product_name_snapshot, order_item_id) AS product_name_snapshot, arg_max(product_category_snapshot, order_item_id) AS product_category_snapshot, arg_max(product_brand_snapshot, order_item_id) AS product_brand_snapshot, arg_max(created_at, order_item_id) AS created_at, arg_max(updated_at, order_item_id) AS updated_at, arg_max(created_by, order_item_id) AS created_by, arg_max(updated_by, order_item_id) AS updated_by FROM order_items GROUP BY order_external_id, product_sku)
  UNION ALL
  SELECT CASE WHEN business_key <> '' AND json_extract_string(body, '$.product_sku') <> '' THEN md5(md5(business_key || '|order_service') || '|' || md5(json_extract_string(body, '$.product_sku') || '|order_service')) END, load_date, 1, source_lsn, "offset", "partition", topic, TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) AS quantity, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.unit_price'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.unit_price')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.unit_price')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.unit_price')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.unit_price'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.unit_price') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS unit_price, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.total_price'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.total_price')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.total_price')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.total_price')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(15,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.total_price'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.total_price') AS DECIMAL(38,18)) AS DECIMAL(15,2)) END) AS total_price, json_extract_string(body, '$.product_name_snapshot') AS product_name_snapshot, json_extract_string(body, '$.product_category_snapshot') AS product_category_snapshot, json_extract_string(body, '$.product_brand_snapshot') AS product_brand_snapshot, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at, json_extract_string(body, '$.created_by') AS created_by, json_extract_string(body, '$.updated_by') AS updated_by
  FROM acc WHERE table_name = 'order_items'),
items_v AS (
  SELECT pk, load_date, first(quantity ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS quantity, first(unit_price ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS unit_price, first(total_price ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS total_price, first(product_name_snapshot ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_name_snapshot, first(product_category_snapshot ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_category_snapshot, first(product_brand_snapshot ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_brand_snapshot, first(created_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_at, first(updated_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_at, first(created_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_by, first(updated_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_by
  FROM items_rows WHERE pk IS NOT NULL AND (quantity IS NOT NULL OR unit_price IS NOT NULL OR total_price IS NOT NULL OR product_name_snapshot IS NOT NULL OR product_category_snapshot IS NOT NULL OR product_brand_snapshot IS NOT NULL OR created_at IS NOT NULL OR updated_at IS NOT NULL OR created_by IS NOT NULL OR updated_by IS NOT NULL) GROUP BY pk, load_date),
items AS (
  SELECT *, lead(load_date) OVER (PARTITION BY pk ORDER BY load_date) AS load_end_date FROM items_v),
pdet_rows AS (
  SELECT CASE WHEN product_sku <> '' THEN md5(product_sku || '|order_service') END AS pk, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS VARCHAR) AS topic, product_name, category, brand, weight_grams, dimensions_length_cm, dimensions_width_cm, dimensions_height_cm, is_active, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
  FROM (SELECT * FROM products)
  UNION ALL
  SELECT CASE WHEN business_key <> '' THEN md5(business_key || '|order_service') END, load_date, 1, source_lsn, "offset", "partition", topic, json_extract_string(body, '$.product_name') AS product_name, json_extract_string(body, '$.category') AS category, json_extract_string(body, '$.brand') AS brand, TRY_CAST(json_extract_string(body, '$.weight_grams') AS INTEGER) AS weight_grams, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_length_cm')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(8,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.dimensions_length_cm'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.dimensions_length_cm') AS DECIMAL(38,18)) AS DECIMAL(8,2)) END) AS dimensions_length_cm, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.dimensions_width_cm'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.dimensions_width_cm')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_width_cm')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_width_cm')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(8,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.dimensions_width_cm'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.dimensions_width_cm') AS DECIMAL(38,18)) AS DECIMAL(8,2)) END) AS dimensions_width_cm, coalesce(CASE WHEN length(try(hex(from_base64(json_extract_string(body, '$.dimensions_height_cm'))))) BETWEEN 1 AND 16 THEN TRY_CAST(CAST(CAST(('0x' || lpad(try(hex(from_base64(json_extract_string(body, '$.dimensions_height_cm')))), 16, CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_height_cm')))), 1, 1) >= '8' THEN 'F' ELSE '0' END))::UBIGINT AS HUGEINT) - CASE WHEN substr(try(hex(from_base64(json_extract_string(body, '$.dimensions_height_cm')))), 1, 1) >= '8' THEN 18446744073709551616 ELSE 0 END AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(8,2)) END, CASE WHEN regexp_full_match(json_extract_string(body, '$.dimensions_height_cm'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.dimensions_height_cm') AS DECIMAL(38,18)) AS DECIMAL(8,2)) END) AS dimensions_height_cm, TRY_CAST(json_extract_string(body, '$.is_active') AS BOOLEAN) AS is_active, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_from') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_from'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_from'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_from, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_to') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_to'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_to'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_to, TRY_CAST(json_extract_string(body, '$.is_current') AS BOOLEAN) AS is_current, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at, json_extract_string(body, '$.created_by') AS created_by, json_extract_string(body, '$.updated_by') AS updated_by
  FROM acc WHERE table_name = 'products'),
pdet_v AS (
  SELECT pk, load_date, first(product_name ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS product_name, first(category ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS category, first(brand ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS brand, first(weight_grams ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS weight_grams, first(dimensions_length_cm ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS dimensions_length_cm, first(dimensions_width_cm ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS dimensions_width_cm, first(dimensions_height_cm ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS dimensions_height_cm, first(is_active ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_active, first(effective_from ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_from, first(effective_to ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_to, first(is_current ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_current, first(created_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_at, first(updated_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_at, first(created_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_by, first(updated_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_by
  FROM pdet_rows WHERE pk IS NOT NULL AND (product_name IS NOT NULL OR category IS NOT NULL OR brand IS NOT NULL OR weight_grams IS NOT NULL OR dimensions_length_cm IS NOT NULL OR dimensions_width_cm IS NOT NULL OR dimensions_height_cm IS NOT NULL OR is_active IS NOT NULL OR effective_from IS NOT NULL OR effective_to IS NOT NULL OR is_current IS NOT NULL OR created_at IS NOT NULL OR updated_at IS NOT NULL OR created_by IS NOT NULL OR updated_by IS NOT NULL) GROUP BY pk, load_date),
pdet AS (
  SELECT *, lead(load_date) OVER (PARTITION BY pk ORDER BY load_date) AS load_end_date FROM pdet_v),
odet_rows AS (
  SELECT CASE WHEN order_external_id <> '' THEN md5(order_external_id || '|order_service') END AS pk, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS VARCHAR) AS topic, order_number, order_date, status, delivery_type, expected_delivery_date, actual_delivery_date, payment_method, payment_status, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
  FROM (SELECT * FROM shop_orders)
  UNION ALL
  SELECT CASE WHEN business_key <> '' THEN md5(business_key || '|order_service') END, load_date, 1, source_lsn, "offset", "partition", topic, json_extract_string(body, '$.order_number') AS order_number, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.order_date') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.order_date'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS order_date, json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.delivery_type') AS delivery_type, CAST(DATE '1970-01-01' + TRY_CAST(json_extract_string(body, '$.expected_delivery_date') AS INTEGER) AS DATE) AS expected_delivery_date, CAST(DATE '1970-01-01' + TRY_CAST(json_extract_string(body, '$.actual_delivery_date') AS INTEGER) AS DATE) AS actual_delivery_date, json_extract_string(body, '$.payment_method') AS payment_method, json_extract_string(body, '$.payment_status') AS payment_status, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_from') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_from'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_from'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_from, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_to') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_to'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_to'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_to, TRY_CAST(json_extract_string(body, '$.is_current') AS BOOLEAN) AS is_current, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at, json_extract_string(body, '$.created_by') AS created_by, json_extract_string(body, '$.updated_by') AS updated_by
  FROM acc WHERE table_name = 'orders'),
odet_v AS (
  SELECT pk, load_date, first(order_number ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS order_number, first(order_date ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS order_date, first(status ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS status, first(delivery_type ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS delivery_type, first(expected_delivery_date ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS expected_delivery_date, first(actual_delivery_date ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS actual_delivery_date, first(payment_method ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS payment_method, first(payment_status ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS payment_status, first(effective_from ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_from, first(effective_to ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_to, first(is_current ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_current, first(created_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_at, first(updated_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_at, first(created_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_by, first(updated_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_by
  FROM odet_rows WHERE pk IS NOT NULL AND (order_number IS NOT NULL OR order_date IS NOT NULL OR status IS NOT NULL OR delivery_type IS NOT NULL OR expected_delivery_date IS NOT NULL OR actual_delivery_date IS NOT NULL OR payment_method IS NOT NULL OR payment_status IS NOT NULL OR effective_from IS NOT NULL OR effective_to IS NOT NULL OR is_current IS NOT NULL OR created_at IS NOT NULL OR updated_at IS NOT NULL OR created_by IS NOT NULL OR updated_by IS NOT NULL) GROUP BY pk, load_date),
odet AS (
  SELECT *, lead(load_date) OVER (PARTITION BY pk ORDER BY load_date) AS load_end_date FROM odet_v),
hp AS (
  SELECT md5(k || '|order_service') AS hub_product_key, k AS product_sku FROM (
    SELECT product_sku AS k FROM products UNION ALL SELECT product_sku FROM order_items
    UNION ALL SELECT business_key FROM acc WHERE table_name = 'products'
    UNION ALL SELECT json_extract_string(body, '$.product_sku') FROM acc WHERE table_name = 'order_items')
  WHERE k IS NOT NULL AND k <> '' GROUP BY k),
lk AS (
  SELECT DISTINCT md5(o || '|order_service') AS hub_order_key, md5(p || '|order_service') AS hub_product_key,
         md5(md5(o || '|order_service') || '|' || md5(p || '|order_service')) AS link_key FROM (
    SELECT order_external_id AS o, product_sku AS p FROM order_items
    UNION ALL SELECT business_key, json_extract_string(body, '$.product_sku') FROM acc WHERE table_name = 'order_items')
  WHERE o IS NOT NULL AND o <> '' AND p IS NOT NULL AND p <> ''),
lines AS (
  SELECT CAST(coalesce(od.order_date, it.created_at, it.load_date) AS DATE) AS purchase_date, hp.product_sku,
         it.quantity, it.unit_price, it.total_price, it.product_name_snapshot, it.product_category_snapshot,
         it.product_brand_snapshot, pd.product_name, pd.category, pd.brand
  FROM lk JOIN items it ON it.pk = lk.link_key AND it.load_end_date IS NULL
  JOIN hp ON hp.hub_product_key = lk.hub_product_key
  LEFT JOIN pdet pd ON pd.pk = lk.hub_product_key AND pd.load_end_date IS NULL
  LEFT JOIN odet od ON od.pk = lk.hub_order_key AND od.load_end_date IS NULL),
g AS (
  SELECT purchase_date, product_sku,
         max(coalesce(product_name, product_name_snapshot, product_sku)) AS product_name,
         max(coalesce(category, product_category_snapshot, 'Unknown')) AS category,
         coalesce(max(brand), max(product_brand_snapshot), 'UNKNOWN') AS supplier_key,
         max(coalesce(brand, product_brand_snapshot, 'Unknown')) AS supplier_name,
         CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS purchase_qty,
         CAST(sum(coalesce(total_price, 0)) AS DECIMAL(25,2)) AS total_purchase_amount,
         CAST(sum(coalesce(unit_price, 0) * 100) AS HUGEINT) AS cents, count(*) AS n
  FROM lines WHERE purchase_date IS NOT NULL GROUP BY purchase_date, product_sku)
SELECT purchase_date, product_sku,
       least(('0x' || substr(md5(product_sku), 1, 8))::BIGINT, 4294967296 - ('0x' || substr(md5(product_sku), 1, 8))::BIGINT) AS product_id,
       product_name, category,
       least(('0x' || substr(md5(supplier_key), 1, 8))::BIGINT, 4294967296 - ('0x' || substr(md5(supplier_key), 1, 8))::BIGINT) AS supplier_id,
       supplier_name, purchase_qty, total_purchase_amount,
       CAST(CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + n) // (2 * n)
                      ELSE -((2 * (-cents) * 10000 + n) // (2 * n)) END AS DECIMAL(38,0))
            * CAST('0.000001' AS DECIMAL(7,6)) AS DECIMAL(19,6)) AS avg_unit_price
FROM g
