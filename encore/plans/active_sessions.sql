SELECT userId, sessionId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM page_view_events WHERE sessionId IS NOT NULL AND ts IS NOT NULL
GROUP BY userId, sessionId
