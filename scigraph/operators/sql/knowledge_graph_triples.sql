-- All links of the graph as distinct triples.
SELECT DISTINCT * FROM (
  SELECT paper_id AS subject_id, 'cites' AS relation, paper_reference_id AS object_id FROM paper_references
  UNION ALL SELECT paper_id, 'written_by', author_id FROM paper_author_affiliations
  UNION ALL SELECT author_id, 'affiliated_with', affiliation_id FROM paper_author_affiliations
  UNION ALL SELECT paper_id, 'has_field', field_of_study_id FROM paper_fields_of_study
  UNION ALL SELECT paper_id, 'published_in', journal_id FROM papers
  UNION ALL SELECT paper_id, 'published_in', conference_series_id FROM papers
  UNION ALL SELECT child_field_of_study_id, 'child_of', field_of_study_id FROM field_of_study_children)
WHERE subject_id <> object_id
