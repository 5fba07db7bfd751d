SELECT batch_date, source_table, column_name, count(*) FILTER (NOT missing) AS value_count,
       CASE WHEN bool_and(missing) THEN 'empty'
            WHEN bool_and(missing OR regexp_full_match(field_text, '-?(\d|[1-9]\d+)'))
                THEN 'integer'
            WHEN bool_and(missing OR regexp_full_match(field_text, '-?(\d|[1-9]\d+)(\.\d+)?'))
                THEN 'decimal'
            WHEN bool_and(missing OR (regexp_full_match(field_text, '\d{4}-\d\d-\d\d')
                                      AND field_text >= '0001'
                                      AND TRY_CAST(field_text AS DATE) IS NOT NULL))
                THEN 'date'
            ELSE 'string' END AS detected_type
FROM {{record_fields}}
GROUP BY ALL
