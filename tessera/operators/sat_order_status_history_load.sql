-- Order status events: one per order and change time, the first record written wins.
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
  SELECT order_external_id AS k, changed_at, TIMESTAMP '2025-04-01 00:00:00' AS load_date, history_id,
         CAST(NULL AS BIGINT) AS "offset", old_status, new_status, change_reason, changed_by, session_id,
         ip_address, notes
  FROM order_status_history
  UNION ALL
  SELECT business_key, coalesce(make_timestamp(TRY_CAST(json_extract_string(body, '$.changed_at') AS BIGINT)), CASE WHEN regexp_full_match(json_extract_string(body, '$.changed_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?') THEN TRY_CAST(replace(replace(json_extract_string(body, '$.changed_at'), 'T', ' '), 'Z', '') AS TIMESTAMP) END), load_date, TRY_CAST(json_extract_string(body, '$.history_id') AS BIGINT), "offset",
         json_extract_string(body, '$.old_status'), json_extract_string(body, '$.new_status'), json_extract_string(body, '$.change_reason'), json_extract_string(body, '$.changed_by'), json_extract_string(body, '$.session_id'),
         json_extract_string(body, '$.ip_address'), json_extract_string(body, '$.notes')
  FROM acc WHERE table_name = 'order_status_history')
SELECT md5(k || '|order_service') AS hub_order_key, changed_at,
       min(load_date) AS load_date, 'cdc_vault_loader' AS record_source,
       first(old_status ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS old_status,
       first(new_status ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS new_status,
       first(change_reason ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS change_reason,
       first(changed_by ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS changed_by,
       first(session_id ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS session_id,
       first(ip_address ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS ip_address,
       first(notes ORDER BY load_date, history_id NULLS FIRST, "offset" NULLS FIRST) AS notes
FROM rows WHERE k IS NOT NULL AND k <> '' AND changed_at IS NOT NULL
GROUP BY k, changed_at
