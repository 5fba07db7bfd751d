WITH latest AS (
    SELECT * EXCLUDE (batch_date, received_at)
    FROM {{line_records}}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT *, (SELECT count(*) FROM order_details d
           WHERE d.order_id = latest.order_id AND d.product_id = latest.product_id) AS replaced_lines
FROM latest
UNION ALL
SELECT *, NULL, 0 FROM order_details ANTI JOIN latest USING (order_id, product_id)
