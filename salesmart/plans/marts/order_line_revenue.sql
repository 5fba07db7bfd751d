SELECT d.order_id, d.product_id, d.unit_price, quantity, discount, month, customer_id, employee_id,
       p.product_id IS NOT NULL AS product_known, supplier_id, category_id,
       amount::DECIMAL(18, 4) AS gross_revenue
FROM {{line_amounts}} d
JOIN {{dated_orders}} o ON o.order_id = d.order_id
LEFT JOIN products p ON p.product_id = d.product_id
