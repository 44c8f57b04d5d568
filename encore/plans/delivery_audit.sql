-- Landed rows, distinct (user, session, item, time) events, redeliveries and exact repeats.
WITH c AS (
  SELECT 'listen_events' AS table_name, (SELECT count(*) FROM listen_events) AS landed_rows,
         (SELECT count(*) FROM (SELECT DISTINCT userId, sessionid, itemInSession, ts FROM listen_events)) AS distinct_events,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_events)) AS distinct_rows
  UNION ALL
  SELECT 'page_view_events', (SELECT count(*) FROM page_view_events),
         (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession, ts FROM page_view_events)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM page_view_events))
  UNION ALL
  SELECT 'auth_events', (SELECT count(*) FROM auth_events),
         (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession, ts FROM auth_events)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM auth_events))
)
SELECT table_name, landed_rows, distinct_events, landed_rows - distinct_events AS redelivered_rows,
       landed_rows - distinct_rows AS exact_repeats
FROM c
