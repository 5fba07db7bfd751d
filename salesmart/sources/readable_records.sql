-- The records whose fields all fit, with their values in column order.
SELECT record_id, source_table, batch_date, received_at, list(plain_value ORDER BY place) AS v
FROM {{record_fields}}
GROUP BY ALL
HAVING bool_and(fits)
