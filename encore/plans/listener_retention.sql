WITH plays AS (SELECT userId, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week
               FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
     cohorts AS (SELECT userId, min(week) AS cohort_week FROM plays GROUP BY userId),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, week, any_value(cohort_users) AS cohort_users, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) / any_value(cohort_users) AS retention
FROM plays JOIN cohorts USING (userId) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
