-- Orphan rows and ids of every link column.
WITH ent AS (SELECT affiliation_id AS v FROM affiliations UNION SELECT journal_id FROM journals
             UNION SELECT conference_series_id FROM conference_series UNION SELECT field_of_study_id FROM fields_of_study),
ch AS (
  SELECT 'papers' AS t, 'journal_id' AS c, journal_id AS v, journal_id IN (SELECT journal_id FROM journals) AS ok FROM papers WHERE journal_id IS NOT NULL
  UNION ALL SELECT 'papers', 'conference_series_id', conference_series_id, conference_series_id IN (SELECT conference_series_id FROM conference_series) FROM papers WHERE conference_series_id IS NOT NULL
  UNION ALL SELECT 'paper_author_affiliations', 'paper_id', paper_id, paper_id IN (SELECT paper_id FROM papers) FROM paper_author_affiliations
  UNION ALL SELECT 'paper_references', 'paper_id', paper_id, paper_id IN (SELECT paper_id FROM papers) FROM paper_references
  UNION ALL SELECT 'paper_fields_of_study', 'paper_id', paper_id, paper_id IN (SELECT paper_id FROM papers) FROM paper_fields_of_study
  UNION ALL SELECT 'paper_abstracts', 'paper_id', paper_id, paper_id IN (SELECT paper_id FROM papers) FROM paper_abstracts
  UNION ALL SELECT 'paper_references', 'paper_reference_id', paper_reference_id, paper_reference_id IN (SELECT paper_id FROM papers) FROM paper_references WHERE paper_reference_id IS NOT NULL
  UNION ALL SELECT 'paper_embeddings', 'entity_id', entity_id, entity_id IN (SELECT paper_id FROM papers) FROM paper_embeddings
  UNION ALL SELECT 'paper_author_affiliations', 'affiliation_id', affiliation_id, affiliation_id IN (SELECT affiliation_id FROM affiliations) FROM paper_author_affiliations WHERE affiliation_id IS NOT NULL
  UNION ALL SELECT 'paper_fields_of_study', 'field_of_study_id', field_of_study_id, field_of_study_id IN (SELECT field_of_study_id FROM fields_of_study) FROM paper_fields_of_study
  UNION ALL SELECT 'field_of_study_children', 'field_of_study_id', field_of_study_id, field_of_study_id IN (SELECT field_of_study_id FROM fields_of_study) FROM field_of_study_children
  UNION ALL SELECT 'field_of_study_children', 'child_field_of_study_id', child_field_of_study_id, child_field_of_study_id IN (SELECT field_of_study_id FROM fields_of_study) FROM field_of_study_children
  UNION ALL SELECT 'entity_embeddings', 'entity_id', entity_id, entity_id IN (SELECT v FROM ent) FROM entity_embeddings)
SELECT t AS table_name, c AS column_name, CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT v) FILTER (WHERE NOT ok) AS BIGINT) AS orphan_ids
FROM ch GROUP BY 1, 2
