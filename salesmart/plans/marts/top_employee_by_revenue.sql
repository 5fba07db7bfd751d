SELECT month, employee_id, employee_name, total_gross_revenue
FROM {{employee_monthly_rank}}
WHERE employee_rank = 1 AND employee_id IN (SELECT employee_id FROM employees)
