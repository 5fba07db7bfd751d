SELECT month, category_id, category_name, total_gross_revenue
FROM {{category_monthly_rank}}
WHERE category_rank = 1 AND category_id IN (SELECT category_id FROM categories)
