SELECT * EXCLUDE (batch_date)
FROM {{order_records}} ANTI JOIN order_headers USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, record_id) = 1
