SELECT batch_date, source_table, key_text, count(*) AS records, count(DISTINCT v) AS versions,
       min(record_id) AS first_record_id
FROM (SELECT *, v[1] AS key_text FROM {{readable_records}})
WHERE source_table NOT IN ('order_details', 'employee_territories')
GROUP BY batch_date, source_table, key_text
HAVING key_text IS NULL OR count(*) > 1
