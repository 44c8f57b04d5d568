SELECT count(*) AS sessions,
       avg((epoch_ms(session_end) - epoch_ms(session_start)) / 1000.0) AS avg_duration_seconds
FROM (SELECT userId, sessionId, min(ts) AS session_start, max(ts) AS session_end
      FROM page_view_events WHERE sessionId IS NOT NULL AND ts IS NOT NULL
      GROUP BY userId, sessionId)
