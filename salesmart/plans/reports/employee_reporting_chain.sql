WITH RECURSIVE below (employee_id, ending, top_id, depth, chain) AS (
    SELECT employee_id, CASE WHEN reports_to IS NULL THEN 'rooted' ELSE 'broken' END, employee_id,
           0, employee_id::VARCHAR
    FROM employees
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, ending, top_id, depth + 1, chain || '/' || e.employee_id
    FROM employees e JOIN below ON below.employee_id = e.reports_to
)
SELECT employee_id, coalesce(ending, 'cyclic') AS status, top_id, depth, chain
FROM employees LEFT JOIN below USING (employee_id)
