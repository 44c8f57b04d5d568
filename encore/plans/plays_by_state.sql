SELECT state, count(*) AS plays FROM wide_streams GROUP BY state
