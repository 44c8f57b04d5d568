-- Committed-offset rate per group and topic: every step t joined to the samples in (t - 300 s, t].
WITH s AS (
  SELECT list_sort(map_entries(labels)) AS series, epoch_us(ts) AS us, max(value) AS v
  FROM metric_samples WHERE metric = 'kafka_consumergroup_current_offset'
  GROUP BY 1, 2
), p AS (
  SELECT *, lag(us) OVER w AS pus, lag(v) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY series ORDER BY us)
), steps AS (
  SELECT range AS t FROM range(
    (SELECT CAST(floor(min(us) / 60000000) AS BIGINT) * 60000000 FROM s),
    (SELECT max(us) FROM s) + 360000000, 60000000)
), w AS (
  SELECT steps.t, p.series, count(*) AS n, min(p.us) AS f, max(p.us) AS l,
         sum(CASE WHEN p.pus > steps.t - 300000000
                  THEN CASE WHEN p.v >= p.pv THEN p.v - p.pv ELSE p.v END END) AS inc
  FROM steps JOIN p ON p.us > steps.t - 300000000 AND p.us <= steps.t
  GROUP BY steps.t, p.series
), r AS (
  SELECT t, map_from_entries(series) AS labels,
         CASE WHEN n >= 2 THEN coalesce(inc, 0) / ((l - f) / 1000000.0) END AS rate
  FROM w
)
SELECT to_timestamp(t / 1000000) AS ts, labels['consumergroup'] AS consumergroup, labels['topic'] AS topic,
       sum(rate) AS rate
FROM r WHERE rate IS NOT NULL GROUP BY ALL
