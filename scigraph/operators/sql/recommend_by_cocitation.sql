-- Papers co-cited with the most cited reference, top 20 with titles.
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id IS NOT NULL),
seed AS (SELECT paper_reference_id AS s FROM r GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
c AS (SELECT b.paper_reference_id AS paper_id, count(*) AS score
      FROM r a JOIN r b ON a.paper_id = b.paper_id
      WHERE a.paper_reference_id = (SELECT s FROM seed) AND b.paper_reference_id <> a.paper_reference_id
      GROUP BY 1)
SELECT c.paper_id, p.paper_title, CAST(c.score AS BIGINT) AS score
FROM c JOIN papers p ON p.paper_id = c.paper_id ORDER BY score DESC, c.paper_id LIMIT 20
