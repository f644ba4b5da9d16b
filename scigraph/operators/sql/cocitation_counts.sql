-- Distinct citing papers whose reference set holds both papers of a pair.
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id IS NOT NULL)
SELECT a.paper_reference_id AS reference_id, b.paper_reference_id AS co_reference_id,
       CAST(count(*) AS BIGINT) AS score
FROM r a JOIN r b ON a.paper_id = b.paper_id AND a.paper_reference_id < b.paper_reference_id
GROUP BY 1, 2
