SELECT month, supplier_id, company_name AS supplier_name,
       sum(gross_revenue)::DECIMAL(18, 4) AS total_gross_revenue
FROM {{order_line_revenue}} JOIN suppliers USING (supplier_id)
GROUP BY ALL
