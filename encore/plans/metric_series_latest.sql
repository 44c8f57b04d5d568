SELECT ts, metric, labels, value FROM series_latest
