SELECT ts, metric, labels, value FROM series_latest
WHERE metric IN ('flink_jobmanager_Status_JVM_CPU_Load', 'flink_taskmanager_Status_JVM_CPU_Load')
