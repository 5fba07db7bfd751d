WITH coverage AS (
    SELECT employee_id, region_id, region_description,
           count(*) OVER (PARTITION BY employee_id) AS ways
    FROM employee_territories JOIN territories USING (territory_id) JOIN regions USING (region_id)
    GROUP BY employee_id, region_id, region_description
)
SELECT month, region_id, region_description, sum(gross_revenue)::DECIMAL(18, 4) AS covered_revenue,
       sum(gross_revenue / coalesce(ways, 1)) AS allocated_revenue
FROM {{order_line_revenue}} LEFT JOIN coverage USING (employee_id)
WHERE gross_revenue IS NOT NULL
GROUP BY ALL
