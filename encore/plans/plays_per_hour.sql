SELECT dateHour, count(*) AS plays FROM wide_streams GROUP BY dateHour
