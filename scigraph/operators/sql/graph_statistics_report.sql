-- Rows of every snapshot table with its kind.
SELECT 'papers' AS table_name, 'entity' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM papers
UNION ALL SELECT 'affiliations', 'entity', count(*) FROM affiliations
UNION ALL SELECT 'journals', 'entity', count(*) FROM journals
UNION ALL SELECT 'conference_series', 'entity', count(*) FROM conference_series
UNION ALL SELECT 'fields_of_study', 'entity', count(*) FROM fields_of_study
UNION ALL SELECT 'paper_author_affiliations', 'relation', count(*) FROM paper_author_affiliations
UNION ALL SELECT 'paper_references', 'relation', count(*) FROM paper_references
UNION ALL SELECT 'paper_fields_of_study', 'relation', count(*) FROM paper_fields_of_study
UNION ALL SELECT 'paper_abstracts', 'relation', count(*) FROM paper_abstracts
UNION ALL SELECT 'paper_embeddings', 'relation', count(*) FROM paper_embeddings
UNION ALL SELECT 'field_of_study_children', 'relation', count(*) FROM field_of_study_children
UNION ALL SELECT 'entity_embeddings', 'relation', count(*) FROM entity_embeddings
