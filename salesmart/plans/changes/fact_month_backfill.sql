WITH merged_orders AS {{orders_upsert}},
merged_lines AS {{order_details_apply_corrections}},
corrected AS (
    WITH order_headers AS (FROM merged_orders), order_details AS (FROM merged_lines)
    SELECT month, order_id, amount FROM {{line_amounts}} JOIN {{dated_orders}} USING (order_id)
), both_versions AS (
    SELECT *, true AS in_range FROM corrected
    UNION ALL
    SELECT month, order_id, amount, false
    FROM {{line_amounts}} JOIN {{dated_orders}} USING (order_id)
)
SELECT month, in_range, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(amount)::DECIMAL(18, 4) AS revenue
FROM both_versions
WHERE in_range = coalesce(month BETWEEN '2024-11-01' AND '2025-01-01', false)
GROUP BY ALL
