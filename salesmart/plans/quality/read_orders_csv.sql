SELECT s.record_id,
       CASE WHEN o.record_id IS NOT NULL THEN 'ok'
            WHEN s.record_id IN (SELECT record_id FROM {{record_fields}}) THEN 'mistyped'
            ELSE 'malformed' END AS status,
       o.* EXCLUDE (record_id, batch_date, received_at)
FROM source_records s LEFT JOIN {{order_records}} o ON o.record_id = s.record_id
WHERE source_table = 'order_headers'
