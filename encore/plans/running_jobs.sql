SELECT ts, sum(value) AS running_jobs FROM series_latest
WHERE metric = 'flink_jobmanager_numRunningJobs' GROUP BY ts
