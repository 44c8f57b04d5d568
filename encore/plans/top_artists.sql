-- Ten most-played artists of the wide table, ties broken by name.
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artistName) AS INTEGER) AS "rank",
       artistName, plays
FROM (SELECT artistName, count(*) AS plays FROM wide_streams GROUP BY artistName)
QUALIFY "rank" <= 10
