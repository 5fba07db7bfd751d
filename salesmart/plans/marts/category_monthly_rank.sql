SELECT month, category_id, category_name,
       sum(gross_revenue)::DECIMAL(18, 4) AS total_gross_revenue,
       rank() OVER (PARTITION BY month ORDER BY sum(gross_revenue) DESC NULLS LAST)::INTEGER
           AS category_rank
FROM {{order_line_revenue}} LEFT JOIN categories USING (category_id)
WHERE product_known
GROUP BY month, category_id, category_name
