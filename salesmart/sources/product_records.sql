-- The readable product records, typed.
SELECT v[1]::BIGINT AS product_id, v[2] AS product_name, v[3]::BIGINT AS supplier_id,
       v[4]::BIGINT AS category_id, v[5] AS quantity_per_unit, v[6]::DECIMAL(12, 2) AS unit_price,
       v[7]::INTEGER AS units_in_stock, v[8]::INTEGER AS units_on_order,
       v[9]::INTEGER AS reorder_level, v[10]::INTEGER AS discontinued, record_id, batch_date
FROM {{readable_records}}
WHERE source_table = 'products'
