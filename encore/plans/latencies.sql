-- Landing delay in milliseconds of every row with an event time, per table.
SELECT 'listen_events' AS topic, ts, CAST(epoch_ms(processed_time) - epoch_ms(ts) AS DOUBLE) AS latency_ms
FROM listen_events WHERE ts IS NOT NULL
UNION ALL
SELECT 'page_view_events', ts, CAST(epoch_ms(processed_time) - epoch_ms(ts) AS DOUBLE)
FROM page_view_events WHERE ts IS NOT NULL
UNION ALL
SELECT 'auth_events', ts, CAST(epoch_ms(processed_time) - epoch_ms(ts) AS DOUBLE)
FROM auth_events WHERE ts IS NOT NULL
