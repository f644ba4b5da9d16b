-- Fields named like the first top-level field.
SELECT * FROM fields_of_study WHERE normalized_name =
  (SELECT normalized_name FROM fields_of_study WHERE level = 0 ORDER BY field_of_study_id LIMIT 1)
