-- Distinct listeners per UTC day.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', "timestamp"))) AS bucket, count(DISTINCT userId) AS active_users
FROM wide_streams GROUP BY 1
