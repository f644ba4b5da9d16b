-- Distinct citing papers of every paper, 0 when never cited.
WITH c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references
           WHERE paper_reference_id IS NOT NULL AND paper_reference_id <> paper_id)
SELECT p.paper_id, CAST(count(c.paper_id) AS BIGINT) AS citations
FROM papers p LEFT JOIN c ON c.paper_reference_id = p.paper_id GROUP BY p.paper_id
