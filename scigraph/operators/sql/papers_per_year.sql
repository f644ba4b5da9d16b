-- Papers per year; NULL year is its own row.
SELECT year, CAST(count(*) AS BIGINT) AS papers FROM papers GROUP BY year
