-- Papers linked to both fields of a pair.
WITH l AS (SELECT DISTINCT paper_id, field_of_study_id FROM paper_fields_of_study)
SELECT a.field_of_study_id AS field1, b.field_of_study_id AS field2, CAST(count(*) AS BIGINT) AS papers
FROM l a JOIN l b ON a.paper_id = b.paper_id AND a.field_of_study_id < b.field_of_study_id GROUP BY 1, 2
