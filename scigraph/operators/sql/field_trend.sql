-- Yearly papers of the first top-level field's name beside all papers.
WITH f AS (SELECT DISTINCT l.paper_id FROM paper_fields_of_study l
           JOIN fields_of_study s ON s.field_of_study_id = l.field_of_study_id
           WHERE s.normalized_name = (SELECT normalized_name FROM fields_of_study WHERE level = 0
                                      ORDER BY field_of_study_id LIMIT 1))
SELECT p.year, CAST(count(*) AS BIGINT) AS all_papers, CAST(count(f.paper_id) AS BIGINT) AS field_papers
FROM papers p LEFT JOIN f ON f.paper_id = p.paper_id GROUP BY p.year
