SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS event_hour, count(*) AS "rows",
       count(*) FILTER (WHERE latency_ms > 5000) AS late_rows,
       max(latency_ms) / 1000.0 AS max_delay_seconds
FROM latencies GROUP BY topic, event_hour
