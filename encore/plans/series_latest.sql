-- Each series' latest sample per 60 s step (ties at one time: the largest value).
SELECT to_timestamp(step * 60) AS ts, metric, map_from_entries(series) AS labels,
       arg_max(value, {'t': ts, 'v': value}) AS value
FROM (SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS step, metric,
             list_sort(map_entries(labels)) AS series, ts, value
      FROM metric_samples)
GROUP BY step, metric, series
