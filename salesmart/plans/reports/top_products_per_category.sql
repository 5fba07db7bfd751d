SELECT month, s.category_id, category_name, product_id, product_name,
       sum(gross_revenue)::DECIMAL(18, 4) AS revenue,
       (rank() OVER (in_category ORDER BY sum(gross_revenue) DESC))::INTEGER AS product_rank,
       sum(gross_revenue) / nullif(sum(sum(gross_revenue)) OVER in_category, 0) AS category_share
FROM {{order_line_revenue}} s
JOIN products USING (product_id)
JOIN categories c ON c.category_id = s.category_id
WHERE gross_revenue IS NOT NULL
GROUP BY month, s.category_id, category_name, product_id, product_name
WINDOW in_category AS (PARTITION BY month, s.category_id)
QUALIFY product_rank <= 3
