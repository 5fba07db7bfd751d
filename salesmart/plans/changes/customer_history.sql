WITH states AS (
    SELECT list_value(*COLUMNS(*)) AS v, NULL::DATE AS valid_from FROM customers
    UNION ALL
    SELECT arg_max(v, record_id), batch_date
    FROM {{readable_records}}
    WHERE source_table = 'customers' AND v[1] IS NOT NULL
    GROUP BY v[1], batch_date
), changed AS (
    SELECT * FROM states
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY v[1] ORDER BY valid_from NULLS FIRST)
)
SELECT v[1] AS customer_id, v[2] AS company_name, v[3] AS contact_name, v[4] AS contact_title,
       v[5] AS address, v[6] AS city, v[7] AS region, v[8] AS postal_code, v[9] AS country,
       v[10] AS phone, v[11] AS fax, (row_number() OVER in_time)::INTEGER AS version_number,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW in_time AS (PARTITION BY v[1] ORDER BY valid_from NULLS FIRST)
