SELECT 'order_headers' AS table_name, order_id::VARCHAR AS key_text
FROM order_headers ANTI JOIN order_details USING (order_id)
UNION ALL SELECT 'products', product_id FROM products ANTI JOIN order_details USING (product_id)
UNION ALL SELECT 'customers', customer_id FROM customers ANTI JOIN order_headers USING (customer_id)
UNION ALL SELECT 'employees', employee_id FROM employees ANTI JOIN order_headers USING (employee_id)
UNION ALL SELECT 'suppliers', supplier_id FROM suppliers ANTI JOIN products USING (supplier_id)
UNION ALL SELECT 'categories', category_id FROM categories ANTI JOIN products USING (category_id)
