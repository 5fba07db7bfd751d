WITH ranked (mart, month, winner_id, total_gross_revenue, place, known) AS (
    SELECT 'category', month, category_id, total_gross_revenue, category_rank,
           category_id IN (SELECT category_id FROM categories)
    FROM {{category_monthly_rank}}
    UNION ALL
    SELECT 'employee', month, employee_id, total_gross_revenue, employee_rank,
           employee_id IN (SELECT employee_id FROM employees)
    FROM {{employee_monthly_rank}}
)
SELECT mart, month, winner_id,
       CASE WHEN winner_id IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason,
       total_gross_revenue,
       max(total_gross_revenue) FILTER (known) OVER (PARTITION BY mart, month) AS best_known_revenue
FROM ranked
QUALIFY place = 1 AND known IS NOT TRUE
