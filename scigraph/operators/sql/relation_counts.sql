-- Rows of each link, text and vector table.
SELECT 'paper_author_affiliations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM paper_author_affiliations
UNION ALL SELECT 'paper_references', count(*) FROM paper_references
UNION ALL SELECT 'paper_fields_of_study', count(*) FROM paper_fields_of_study
UNION ALL SELECT 'paper_abstracts', count(*) FROM paper_abstracts
UNION ALL SELECT 'paper_embeddings', count(*) FROM paper_embeddings
UNION ALL SELECT 'field_of_study_children', count(*) FROM field_of_study_children
UNION ALL SELECT 'entity_embeddings', count(*) FROM entity_embeddings
