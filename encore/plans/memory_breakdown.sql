SELECT ts, metric, sum(value) AS total FROM series_latest
WHERE metric IN ('flink_taskmanager_Status_JVM_Memory_Heap_Used',
                 'flink_taskmanager_Status_Flink_Memory_Managed_Used')
GROUP BY ts, metric
