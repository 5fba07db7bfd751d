-- The readable order line records, typed.
SELECT v[1]::BIGINT AS order_id, v[2]::BIGINT AS product_id, v[3]::DECIMAL(12, 2) AS unit_price,
       v[4]::INTEGER AS quantity, v[5]::DECIMAL(4, 2) AS discount, record_id, batch_date, received_at
FROM {{readable_records}}
WHERE source_table = 'order_details'
