-- Citations per age in years between citing and cited papers.
WITH c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references
           WHERE paper_reference_id IS NOT NULL AND paper_reference_id <> paper_id)
SELECT CAST(a.year - b.year AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS citations
FROM c JOIN papers a ON a.paper_id = c.paper_id JOIN papers b ON b.paper_id = c.paper_reference_id
WHERE a.year IS NOT NULL AND b.year IS NOT NULL GROUP BY 1
