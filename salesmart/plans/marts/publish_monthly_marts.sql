SELECT 'dm_supplier_monthly_revenue' AS mart, month, supplier_id AS id, supplier_name AS name,
       total_gross_revenue
FROM {{supplier_monthly_revenue}}
UNION ALL SELECT 'dm_top_selling_category', * FROM {{top_selling_category}}
UNION ALL SELECT 'dm_top_employee_by_revenue', * FROM {{top_employee_by_revenue}}
