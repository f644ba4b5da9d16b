-- Yearly papers of the first top-level field's name.
SELECT p.year, CAST(count(*) AS BIGINT) AS papers FROM papers p WHERE p.paper_id IN (
  SELECT l.paper_id FROM paper_fields_of_study l JOIN fields_of_study f ON f.field_of_study_id = l.field_of_study_id
  WHERE f.normalized_name = (SELECT normalized_name FROM fields_of_study WHERE level = 0
                             ORDER BY field_of_study_id LIMIT 1))
GROUP BY p.year
