WITH leveled AS (SELECT sessionId, level, row_number() OVER (PARTITION BY sessionId ORDER BY ts, level) AS n
                 FROM page_view_events WHERE ts IS NOT NULL AND level IS NOT NULL),
     sessions AS (SELECT sessionId, CAST(timezone('UTC', min(ts)) AS DATE) AS day,
                         coalesce(bool_or(page = 'NextSong'), false) AS plays
                  FROM page_view_events WHERE sessionId IS NOT NULL GROUP BY sessionId)
SELECT day, level, count(*) AS sessions, count(*) FILTER (WHERE plays) AS reached,
       count(*) FILTER (WHERE plays) / count(*) AS share
FROM sessions LEFT JOIN (SELECT * FROM leveled WHERE n = 1) USING (sessionId)
WHERE day IS NOT NULL GROUP BY day, level
