WITH fields AS {{record_fields}}
SELECT record_id, source_table, batch_date, 'mistyped' AS problem, column_name, field_text
FROM fields
WHERE NOT fits
UNION ALL
SELECT record_id, source_table, batch_date,
       CASE WHEN source_table IN (SELECT source_table FROM {{declared_columns}}) THEN 'malformed'
            ELSE 'unknown_table' END,
       NULL, NULL
FROM source_records ANTI JOIN fields USING (record_id)
