SELECT month, country, customer_id, company_name, sum(gross_revenue)::DECIMAL(18, 4) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM {{order_line_revenue}} JOIN customers USING (customer_id)
WHERE gross_revenue IS NOT NULL
GROUP BY month, country, customer_id, company_name
QUALIFY rank() OVER (PARTITION BY month, country ORDER BY sum(gross_revenue) DESC) = 1
