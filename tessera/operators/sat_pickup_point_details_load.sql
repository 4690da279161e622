-- Sat pickup point details: one version per parent and load time, closed by the next.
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
  SELECT CASE WHEN pickup_point_code <> '' THEN md5(pickup_point_code || '|logistics_service') END AS pk, TIMESTAMP '2025-04-01 00:00:00' AS load_date, 0 AS rnk,
         CAST(NULL AS BIGINT) AS source_lsn, CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS "partition",
         CAST(NULL AS VARCHAR) AS topic, pickup_point_name, pickup_point_type, country, region, city, street_address, postal_code, is_active, max_capacity_packages, operating_hours, contact_phone, partner_name, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
  FROM (SELECT * FROM pickup_points)
  UNION ALL
  SELECT CASE WHEN business_key <> '' THEN md5(business_key || '|logistics_service') END, load_date, 1, source_lsn, "offset", "partition", topic, json_extract_string(body, '$.pickup_point_name') AS pickup_point_name, json_extract_string(body, '$.pickup_point_type') AS pickup_point_type, json_extract_string(body, '$.country') AS country, json_extract_string(body, '$.region') AS region, json_extract_string(body, '$.city') AS city, json_extract_string(body, '$.street_address') AS street_address, json_extract_string(body, '$.postal_code') AS postal_code, TRY_CAST(json_extract_string(body, '$.is_active') AS BOOLEAN) AS is_active, TRY_CAST(json_extract_string(body, '$.max_capacity_packages') AS INTEGER) AS max_capacity_packages, json_extract_string(body, '$.operating_hours') AS operating_hours, json_extract_string(body, '$.contact_phone') AS contact_phone, json_extract_string(body, '$.partner_name') AS partner_name, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_from') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_from'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_from'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_from, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.effective_to') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.effective_to'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.effective_to'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS effective_to, TRY_CAST(json_extract_string(body, '$.is_current') AS BOOLEAN) AS is_current, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.created_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.created_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS created_at, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.updated_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.updated_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS updated_at, json_extract_string(body, '$.created_by') AS created_by, json_extract_string(body, '$.updated_by') AS updated_by
  FROM acc WHERE table_name = 'pickup_points'),
v_v AS (
  SELECT pk, load_date, first(pickup_point_name ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS pickup_point_name, first(pickup_point_type ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS pickup_point_type, first(country ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS country, first(region ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS region, first(city ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS city, first(street_address ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS street_address, first(postal_code ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS postal_code, first(is_active ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_active, first(max_capacity_packages ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS max_capacity_packages, first(operating_hours ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS operating_hours, first(contact_phone ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS contact_phone, first(partner_name ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS partner_name, first(effective_from ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_from, first(effective_to ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS effective_to, first(is_current ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS is_current, first(created_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_at, first(updated_at ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_at, first(created_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS created_by, first(updated_by ORDER BY rnk DESC, source_lsn DESC NULLS LAST, "offset" DESC NULLS LAST, "partition" DESC NULLS LAST, topic DESC NULLS LAST) AS updated_by
  FROM v_rows WHERE pk IS NOT NULL AND (pickup_point_name IS NOT NULL OR pickup_point_type IS NOT NULL OR country IS NOT NULL OR region IS NOT NULL OR city IS NOT NULL OR street_address IS NOT NULL OR postal_code IS NOT NULL OR is_active IS NOT NULL OR max_capacity_packages IS NOT NULL OR operating_hours IS NOT NULL OR contact_phone IS NOT NULL OR partner_name IS NOT NULL OR effective_from IS NOT NULL OR effective_to IS NOT NULL OR is_current IS NOT NULL OR created_at IS NOT NULL OR updated_at IS NOT NULL OR created_by IS NOT NULL OR updated_by IS NOT NULL) GROUP BY pk, load_date),
v AS (
  SELECT *, lead(load_date) OVER (PARTITION BY pk ORDER BY load_date) AS load_end_date FROM v_v)
SELECT pk AS hub_pickup_point_key, load_date, load_end_date, 'cdc_vault_loader' AS record_source, pickup_point_name, pickup_point_type, country, region, city, street_address, postal_code, is_active, max_capacity_packages, operating_hours, contact_phone, partner_name, effective_from, effective_to, is_current, created_at, updated_at, created_by, updated_by
FROM v
