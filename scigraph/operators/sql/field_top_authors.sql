-- The 20 most productive authors per top-level field.
WITH t AS (SELECT DISTINCT l.paper_id, l.field_of_study_id FROM paper_fields_of_study l
           JOIN fields_of_study f ON f.field_of_study_id = l.field_of_study_id
           WHERE f.level = 0 AND l.paper_id IN (SELECT paper_id FROM papers)),
m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations),
c AS (SELECT t.field_of_study_id, m.author_id, count(*) AS papers FROM t JOIN m ON m.paper_id = t.paper_id GROUP BY 1, 2)
SELECT field_of_study_id, author_id, CAST(papers AS BIGINT) AS papers,
       CAST(row_number() OVER (PARTITION BY field_of_study_id ORDER BY papers DESC, author_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 20
