SELECT month, employee_id, last_name || ', ' || first_name AS employee_name,
       sum(amount)::DECIMAL(18, 4) AS total_gross_revenue,
       rank() OVER (PARTITION BY month ORDER BY sum(amount) DESC NULLS LAST)::INTEGER
           AS employee_rank
FROM {{line_amounts}} JOIN {{dated_orders}} USING (order_id)
LEFT JOIN employees USING (employee_id)
GROUP BY month, employee_id, employee_name
