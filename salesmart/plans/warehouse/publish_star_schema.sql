WITH cells AS (
    SELECT 'products' AS source_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'suppliers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM suppliers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'categories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM categories)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_headers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), outputs (table_name, source_table) AS (
    VALUES ('dim_products', 'products'), ('dim_suppliers', 'suppliers'),
           ('dim_categories', 'categories'), ('dim_employees', 'employees'),
           ('dim_orders', 'order_headers'), ('fact_order_details', 'order_details')
)
SELECT table_name, d.column_name, count(c.column_name) AS row_count,
       row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS text_length
FROM outputs JOIN {{declared_columns}} d USING (source_table)
LEFT JOIN cells c ON c.source_table = d.source_table AND c.column_name = d.column_name
GROUP BY table_name, d.column_name, data_type
