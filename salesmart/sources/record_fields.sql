-- Every field of the well-formed records of known tables. plain_value is the typed value as text.
WITH split AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1) AS pieces
    FROM source_records
), unquoted AS (
    SELECT record_id, source_table, batch_date, received_at, place, column_name, data_type,
           CASE WHEN pieces[place] LIKE '"%' THEN replace(pieces[place][2:-2], '""', '"')
                ELSE pieces[place] END AS field_text
    FROM split JOIN {{declared_columns}} USING (source_table)
    WHERE len(pieces) = width AND array_to_string(pieces, ',') = csv_text
)
SELECT *,
       field_text IN ('', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'None',
                      '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN',
                      '-1.#QNAN') AS missing,
       CASE WHEN missing THEN NULL
            WHEN data_type = 'VARCHAR' THEN field_text
            WHEN data_type = 'DATE' THEN
                CASE WHEN regexp_full_match(field_text, '\d{4}-\d\d-\d\d') AND field_text >= '0001'
                     THEN TRY_CAST(field_text AS DATE)::VARCHAR END
            WHEN NOT regexp_full_match(field_text, '-?\d+(\.\d\d?)?') THEN NULL
            WHEN data_type = 'DECIMAL(12,2)' THEN TRY_CAST(field_text AS DECIMAL(12, 2))::VARCHAR
            WHEN data_type = 'DECIMAL(4,2)' THEN TRY_CAST(field_text AS DECIMAL(4, 2))::VARCHAR
            WHEN field_text LIKE '%.%' THEN NULL
            WHEN data_type = 'BIGINT' THEN TRY_CAST(field_text AS BIGINT)::VARCHAR
            WHEN data_type = 'INTEGER' THEN TRY_CAST(field_text AS INTEGER)::VARCHAR
       END AS plain_value,
       missing OR plain_value IS NOT NULL AS fits
FROM unquoted
