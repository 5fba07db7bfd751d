WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM source_records
), batches AS (
    SELECT batch_date, source_table, count(record_id) AS records, max(received_at) AS complete_at
    FROM days CROSS JOIN (SELECT DISTINCT source_table FROM {{declared_columns}})
    LEFT JOIN source_records USING (batch_date, source_table)
    GROUP BY ALL
), compared AS (
    SELECT *, median(records) FILTER (records > 0) OVER (
        PARTITION BY source_table ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_records
    FROM batches
)
SELECT *, CASE WHEN records = 0 THEN 'missing' WHEN records * 3 < usual_records THEN 'short'
               WHEN records > usual_records * 3 THEN 'swollen' ELSE 'ok' END AS finding
FROM compared
