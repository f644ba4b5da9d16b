-- Partners of the strongest pair's smaller id among the 50 strongest pairs.
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id IS NOT NULL),
s AS (SELECT a.paper_reference_id AS x, b.paper_reference_id AS y, count(*) AS score
      FROM r a JOIN r b ON a.paper_id = b.paper_id AND a.paper_reference_id < b.paper_reference_id GROUP BY 1, 2),
k AS (SELECT * FROM s ORDER BY score DESC, x, y LIMIT 50),
seed AS (SELECT x FROM k ORDER BY score DESC, x, y LIMIT 1)
SELECT k.y AS paper_id, p.paper_title, CAST(k.score AS BIGINT) AS score
FROM k JOIN papers p ON p.paper_id = k.y WHERE k.x = (SELECT x FROM seed)
ORDER BY score DESC, k.y LIMIT 20
