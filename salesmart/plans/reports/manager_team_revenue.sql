WITH RECURSIVE team (head, employee_id) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT head, e.employee_id FROM team JOIN employees e ON e.reports_to = team.employee_id
), own AS (
    SELECT employee_id, reports_to, coalesce(sum(amount), 0) AS revenue
    FROM employees LEFT JOIN order_headers USING (employee_id)
    LEFT JOIN {{line_amounts}} USING (order_id)
    GROUP BY ALL
)
SELECT head AS employee_id,
       count(*) FILTER (reports_to = head AND own.employee_id != head) AS direct_reports,
       count(*) AS team_size,
       (sum(revenue) FILTER (own.employee_id = head))::DECIMAL(18, 4) AS own_revenue,
       sum(revenue)::DECIMAL(18, 4) AS team_revenue
FROM team JOIN own USING (employee_id)
GROUP BY head
