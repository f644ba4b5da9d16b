-- Display names for the bag of linked field ids.
SELECT l.field_of_study_id, f.display_name FROM paper_fields_of_study l
JOIN fields_of_study f ON f.field_of_study_id = l.field_of_study_id
