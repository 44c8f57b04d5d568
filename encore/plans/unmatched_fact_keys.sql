-- NULL counts per fact key, and rows with any NULL key.
SELECT k AS key_column, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE CASE k
         WHEN 'dateKey' THEN dateKey IS NULL WHEN 'userKey' THEN userKey IS NULL
         WHEN 'locationKey' THEN locationKey IS NULL WHEN 'artistKey' THEN artistKey IS NULL
         WHEN 'songKey' THEN songKey IS NULL
         ELSE dateKey IS NULL OR userKey IS NULL OR locationKey IS NULL
              OR artistKey IS NULL OR songKey IS NULL END) AS BIGINT) AS null_rows
FROM fact_streams,
     (VALUES ('dateKey'), ('userKey'), ('locationKey'), ('artistKey'), ('songKey'), ('any')) v(k)
GROUP BY k
