-- Distinct natural keys sharing a numeric mart id with another key of the same kind.
WITH k AS (
  SELECT DISTINCT kind, natural_key FROM (
    SELECT 'product' AS kind, product_sku AS natural_key FROM products
    UNION ALL SELECT 'product', product_sku FROM order_items
    UNION ALL SELECT 'brand', brand FROM products
    UNION ALL SELECT 'brand', product_brand_snapshot FROM order_items
    UNION ALL SELECT 'warehouse', warehouse_code FROM warehouses
    UNION ALL SELECT 'warehouse', origin_warehouse_code FROM shipments
    UNION ALL SELECT kind, 'UNKNOWN' FROM (VALUES ('product'), ('brand'), ('warehouse')) v(kind))
  WHERE natural_key IS NOT NULL),
ids AS (SELECT kind, natural_key,
               ('0x' || substr(md5(natural_key), 1, 8))::BIGINT AS u FROM k),
m AS (SELECT kind, natural_key, least(u, 4294967296 - u) AS mart_id FROM ids)
SELECT kind, natural_key, mart_id FROM m
WHERE (kind, mart_id) IN (SELECT kind, mart_id FROM m GROUP BY 1, 2 HAVING count(*) > 1)
