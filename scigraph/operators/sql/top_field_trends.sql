-- Every top-level field against every year with papers.
WITH y AS (SELECT year, count(*) AS all_papers FROM papers GROUP BY year),
t AS (SELECT field_of_study_id FROM fields_of_study WHERE level = 0),
fp AS (SELECT DISTINCT l.paper_id, l.field_of_study_id FROM paper_fields_of_study l
       JOIN t ON t.field_of_study_id = l.field_of_study_id),
c AS (SELECT fp.field_of_study_id, p.year, count(*) AS n FROM fp JOIN papers p ON p.paper_id = fp.paper_id GROUP BY 1, 2)
SELECT t.field_of_study_id, y.year, CAST(coalesce(c.n, 0) AS BIGINT) AS field_papers,
       CAST(y.all_papers AS BIGINT) AS all_papers
FROM t CROSS JOIN y LEFT JOIN c ON c.field_of_study_id = t.field_of_study_id AND c.year IS NOT DISTINCT FROM y.year
