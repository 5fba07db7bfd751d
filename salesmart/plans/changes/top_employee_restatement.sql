WITH merged_orders AS {{orders_upsert}},
merged_lines AS {{order_details_apply_corrections}},
earlier AS {{top_employee_by_revenue}},
later AS (
    WITH order_headers AS (FROM merged_orders), order_details AS (FROM merged_lines)
    FROM {{top_employee_by_revenue}}
)
SELECT coalesce(b.month, a.month) AS month, coalesce(b.employee_id, a.employee_id) AS employee_id,
       b.total_gross_revenue AS revenue_before, a.total_gross_revenue AS revenue_after,
       CASE WHEN b.employee_id IS NULL THEN 'gained' WHEN a.employee_id IS NULL THEN 'lost'
            WHEN revenue_before IS DISTINCT FROM revenue_after THEN 'restated'
            ELSE 'same' END AS change_type
FROM earlier b
FULL JOIN later a ON a.month IS NOT DISTINCT FROM b.month AND a.employee_id = b.employee_id
