-- The readable order records, typed.
SELECT v[1]::BIGINT AS order_id, v[2] AS customer_id, v[3]::BIGINT AS employee_id,
       v[4]::DATE AS order_date, v[5]::DATE AS required_date, v[6]::DATE AS shipped_date,
       v[7]::BIGINT AS ship_via, v[8]::DECIMAL(12, 2) AS freight, v[9] AS ship_name,
       v[10] AS ship_address, v[11] AS ship_city, v[12] AS ship_region, v[13] AS ship_postal_code,
       v[14] AS ship_country, record_id, batch_date, received_at
FROM {{readable_records}}
WHERE source_table = 'order_headers'
