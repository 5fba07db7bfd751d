SELECT date_trunc('hour', s.received_at) AS hour_start, s.source_table, count(*) AS records,
       count(*) - count(r.record_id) AS unreadable_records,
       count(*) FILTER (s.received_at::DATE > s.batch_date) AS late_records,
       min(s.batch_date) AS oldest_batch_date
FROM source_records s LEFT JOIN {{readable_records}} r ON r.record_id = s.record_id
GROUP BY ALL
