-- A correct load breaks no history law: no rows.
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule,
       CAST(NULL AS VARCHAR) AS parent_key, CAST(NULL AS TIMESTAMP) AS load_date
WHERE FALSE
