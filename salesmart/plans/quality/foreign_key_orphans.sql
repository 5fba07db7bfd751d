WITH children (child_table, child_column, parent_table, missing_key) AS (
    SELECT 'territories', 'region_id', 'regions', region_id::VARCHAR FROM territories
    UNION ALL SELECT 'products', 'supplier_id', 'suppliers', supplier_id FROM products
    UNION ALL SELECT 'products', 'category_id', 'categories', category_id FROM products
    UNION ALL SELECT 'order_headers', 'customer_id', 'customers', customer_id FROM order_headers
    UNION ALL SELECT 'order_headers', 'employee_id', 'employees', employee_id FROM order_headers
    UNION ALL SELECT 'order_headers', 'ship_via', 'shippers', ship_via FROM order_headers
    UNION ALL SELECT 'order_details', 'order_id', 'order_headers', order_id FROM order_details
    UNION ALL SELECT 'order_details', 'product_id', 'products', product_id FROM order_details
    UNION ALL SELECT 'employee_territories', 'employee_id', 'employees', employee_id
        FROM employee_territories
    UNION ALL SELECT 'employee_territories', 'territory_id', 'territories', territory_id
        FROM employee_territories
), parents (parent_table, missing_key) AS (
    SELECT 'regions', region_id::VARCHAR FROM regions
    UNION ALL SELECT 'territories', territory_id FROM territories
    UNION ALL SELECT 'suppliers', supplier_id FROM suppliers
    UNION ALL SELECT 'shippers', shipper_id FROM shippers
    UNION ALL SELECT 'categories', category_id FROM categories
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'order_headers', order_id FROM order_headers
)
SELECT *, count(*) AS child_rows
FROM children ANTI JOIN parents USING (parent_table, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
