-- The columns of the staged tables, which their export records follow.
SELECT table_name AS source_table, ordinal_position AS place, column_name, data_type,
       count(*) OVER (PARTITION BY table_name) AS width
FROM information_schema.columns
WHERE table_name IN ('regions', 'territories', 'suppliers', 'shippers', 'categories', 'products',
                     'customers', 'employees', 'order_headers', 'order_details',
                     'employee_territories')
