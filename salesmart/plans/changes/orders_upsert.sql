WITH latest AS (
    SELECT * EXCLUDE (batch_date, received_at)
    FROM {{order_records}}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC, record_id DESC) = 1
), different AS (
    SELECT * EXCLUDE (record_id) FROM latest EXCEPT SELECT * FROM order_headers
)
SELECT * EXCLUDE (record_id), record_id AS last_record_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM different) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM latest
UNION ALL
SELECT *, NULL, 'unchanged' FROM order_headers ANTI JOIN latest USING (order_id)
