WITH plays AS (SELECT userId, sessionid, itemInSession, ts, max(duration) AS duration
               FROM listen_events WHERE ts IS NOT NULL GROUP BY ALL)
SELECT userId, CAST(timezone('UTC', ts) AS DATE) AS day, sum(coalesce(duration, 0)) AS seconds
FROM plays GROUP BY ALL
