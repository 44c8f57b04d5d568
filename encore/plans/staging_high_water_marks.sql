SELECT 'listen_events' AS table_name, count(*) AS "rows", max(processed_time) AS max_processed_time,
       max(ts) AS max_ts FROM listen_events
UNION ALL
SELECT 'page_view_events', count(*), max(processed_time), max(ts) FROM page_view_events
UNION ALL
SELECT 'auth_events', count(*), max(processed_time), max(ts) FROM auth_events
