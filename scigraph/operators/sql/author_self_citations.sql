-- Citations whose citing and cited papers both list the author.
WITH c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references
           WHERE paper_reference_id IS NOT NULL AND paper_reference_id <> paper_id),
m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations)
SELECT a.author_id, CAST(count(*) AS BIGINT) AS self_citations
FROM c JOIN m a ON a.paper_id = c.paper_id JOIN m b ON b.paper_id = c.paper_reference_id AND b.author_id = a.author_id
GROUP BY 1
