SELECT l.record_id, l.batch_date, order_id, l.product_id, l.unit_price,
       CASE WHEN e.record_id IS NULL THEN p.unit_price ELSE e.unit_price END AS list_price,
       CASE WHEN e.record_id IS NOT NULL THEN 'export' WHEN p.product_id IS NOT NULL THEN 'staged'
            ELSE 'unknown' END AS price_source,
       l.unit_price - list_price AS price_gap
FROM {{line_records}} l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN {{product_records}} e ON e.product_id = l.product_id AND e.batch_date <= l.batch_date
QUALIFY row_number() OVER (
    PARTITION BY l.record_id ORDER BY e.batch_date DESC, e.record_id DESC) = 1
