WITH today AS (SELECT max(batch_date) FROM source_records)
SELECT order_id, customer_id, employee_id, required_date,
       ((FROM today) - required_date)::INTEGER AS days_overdue
FROM {{orders_upsert}}
WHERE shipped_date IS NULL AND required_date < (FROM today)
