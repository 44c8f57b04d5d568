SELECT topic, count(*) AS "rows", avg(latency_ms) AS avg_ms, max(latency_ms) AS max_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM latencies GROUP BY topic
