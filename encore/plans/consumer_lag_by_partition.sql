SELECT ts, labels, value AS lag FROM series_latest WHERE metric = 'kafka_consumergroup_lag'
