SELECT l.record_id AS line_record_id, o.record_id AS order_record_id, l.order_id, o.order_date,
       trunc((epoch_us(o.received_at) - epoch_us(l.received_at)) / 1000000)::BIGINT AS wait_seconds
FROM {{line_records}} l
LEFT JOIN {{order_records}} o
    ON o.order_id = l.order_id
   AND o.received_at BETWEEN l.received_at - INTERVAL 24 HOUR AND l.received_at + INTERVAL 24 HOUR
WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM order_headers)
