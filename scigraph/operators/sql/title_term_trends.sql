-- Papers per title term and year.
WITH t AS (SELECT DISTINCT paper_id, year, unnest(regexp_extract_all(lower(paper_title), '[\pL\pN]+')) AS term
           FROM papers)
SELECT term, year, CAST(count(*) AS BIGINT) AS papers FROM t GROUP BY 1, 2
