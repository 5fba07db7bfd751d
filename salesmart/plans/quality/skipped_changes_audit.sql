WITH staged AS (
    SELECT 'suppliers' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM suppliers) t (key_text)
        UNPIVOT INCLUDE NULLS (staged_value FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products) t (key_text)
        UNPIVOT INCLUDE NULLS (staged_value FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
    UNION ALL SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) t (key_text)
        UNPIVOT INCLUDE NULLS (staged_value FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
    UNION ALL SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees) t (key_text)
        UNPIVOT INCLUDE NULLS (staged_value FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
    UNION ALL SELECT 'order_headers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers) t (key_text)
        UNPIVOT INCLUDE NULLS (staged_value FOR column_name IN (COLUMNS(* EXCLUDE key_text)))
), latest AS (
    SELECT record_id, v[1] AS key_text
    FROM {{readable_records}}
    QUALIFY row_number() OVER (
        PARTITION BY source_table, v[1] ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT source_table, key_text, column_name, staged_value, plain_value AS source_value, record_id
FROM latest JOIN {{record_fields}} USING (record_id)
JOIN staged USING (source_table, key_text, column_name)
WHERE staged_value IS DISTINCT FROM plain_value
