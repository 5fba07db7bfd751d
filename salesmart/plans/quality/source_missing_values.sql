WITH fields AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, column_name) AS taken
    FROM {{record_fields}}
)
SELECT source_table, column_name, field_text AS marker, count(*) AS occurrences,
       count(*) / max(taken) AS share
FROM fields
WHERE missing
GROUP BY ALL
