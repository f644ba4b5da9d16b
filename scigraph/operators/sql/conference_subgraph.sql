WITH f AS (SELECT field_of_study_id FROM fields_of_study WHERE normalized_name = (
       SELECT normalized_name FROM fields_of_study WHERE level = 0 ORDER BY field_of_study_id LIMIT 1)),
     p AS (SELECT * FROM papers WHERE conference_series_id IS NOT NULL AND paper_id IN (
       SELECT paper_id FROM paper_fields_of_study WHERE field_of_study_id IN (SELECT * FROM f))),
     i AS (SELECT paper_id FROM p),
     a AS (SELECT * FROM paper_author_affiliations WHERE paper_id IN (SELECT * FROM i)),
     l AS (SELECT * FROM paper_fields_of_study WHERE paper_id IN (SELECT * FROM i)),
     ka AS (SELECT affiliation_id AS id FROM affiliations WHERE affiliation_id IN (SELECT affiliation_id FROM a)),
     kj AS (SELECT journal_id AS id FROM journals WHERE journal_id IN (SELECT journal_id FROM p)),
     kc AS (SELECT conference_series_id AS id FROM conference_series WHERE conference_series_id IN (SELECT conference_series_id FROM p)),
     kf AS (SELECT field_of_study_id AS id FROM fields_of_study WHERE field_of_study_id IN (SELECT field_of_study_id FROM l))
SELECT 'papers' AS table_name, count(*) AS rows FROM p
UNION ALL SELECT 'paper_author_affiliations', count(*) FROM a
UNION ALL SELECT 'paper_references', count(*) FROM paper_references WHERE paper_id IN (SELECT * FROM i) AND paper_reference_id IN (SELECT * FROM i)
UNION ALL SELECT 'paper_citation_contexts', count(*) FROM paper_citation_contexts WHERE paper_id IN (SELECT * FROM i) AND paper_reference_id IN (SELECT * FROM i)
UNION ALL SELECT 'paper_fields_of_study', count(*) FROM l
UNION ALL SELECT 'paper_abstracts', count(*) FROM paper_abstracts WHERE paper_id IN (SELECT * FROM i)
UNION ALL SELECT 'paper_embeddings', count(*) FROM paper_embeddings WHERE entity_id IN (SELECT * FROM i)
UNION ALL SELECT 'fields_of_study', count(*) FROM kf
UNION ALL SELECT 'field_of_study_children', count(*) FROM field_of_study_children WHERE field_of_study_id IN (SELECT * FROM kf) AND child_field_of_study_id IN (SELECT * FROM kf)
UNION ALL SELECT 'affiliations', count(*) FROM ka
UNION ALL SELECT 'journals', count(*) FROM kj
UNION ALL SELECT 'conference_series', count(*) FROM kc
UNION ALL SELECT 'entity_embeddings', count(*) FROM entity_embeddings
  WHERE entity_id IN (SELECT * FROM ka UNION ALL SELECT * FROM kj UNION ALL SELECT * FROM kc UNION ALL SELECT * FROM kf)
