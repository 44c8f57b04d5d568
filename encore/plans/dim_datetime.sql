-- Hourly calendar from 2025-01-01 00:00 UTC, 37514 hours; day of week 0 = Sunday.
SELECT strftime(u, '%Y%m%d%H') AS dateKey, h AS dateHour, hour(u) AS hour,
       dayofweek(u) AS dayOfWeek, day(u) AS dayOfMonth, weekofyear(u) AS weekOfYear,
       month(u) AS month, year(u) AS year, dayofweek(u) IN (0, 6) AS weekendFlag
FROM (SELECT h, timezone('UTC', h) AS u
      FROM (SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_hours(i) AS h FROM range(37514) t(i)))
