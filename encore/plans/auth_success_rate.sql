SELECT count(success) AS attempts, count(*) FILTER (WHERE success) AS successes,
       CASE WHEN count(success) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE success)) / count(success) END AS success_rate
FROM auth_events
