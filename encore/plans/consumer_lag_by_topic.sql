SELECT ts, labels['consumergroup'] AS consumergroup, labels['topic'] AS topic, sum(value) AS lag
FROM series_latest WHERE metric = 'kafka_consumergroup_lag' GROUP BY ALL
