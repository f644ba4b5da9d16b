-- Rows of each entity table.
SELECT 'papers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM papers
UNION ALL SELECT 'affiliations', count(*) FROM affiliations
UNION ALL SELECT 'journals', count(*) FROM journals
UNION ALL SELECT 'conference_series', count(*) FROM conference_series
UNION ALL SELECT 'fields_of_study', count(*) FROM fields_of_study
