SELECT month,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN p.product_id IS NULL THEN 'no_product'
            WHEN s.supplier_id IS NULL THEN 'no_supplier' WHEN amount IS NULL THEN 'no_revenue'
            ELSE 'counted' END AS fate,
       count(*) AS line_count, sum(amount)::DECIMAL(18, 4) AS revenue
FROM {{line_amounts}} d
LEFT JOIN {{dated_orders}} o ON o.order_id = d.order_id
LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
GROUP BY ALL
