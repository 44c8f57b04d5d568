-- Listeners per level over all distinct listeners; a switcher counts in both levels.
SELECT level, count(DISTINCT userId) AS listeners,
       count(DISTINCT userId) / (SELECT count(DISTINCT userId) FROM wide_streams) AS share
FROM wide_streams GROUP BY level
