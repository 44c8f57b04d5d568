SELECT ts, labels['operator_name'] AS operator_name, sum(value) AS records FROM series_latest
WHERE metric = 'flink_taskmanager_job_task_operator_numRecordsOut'
  AND starts_with(labels['operator_name'], 'Source') GROUP BY ALL
