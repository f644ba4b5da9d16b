-- Connected components of the co-author graph, labelled by their smallest author id.
WITH RECURSIVE m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations),
e AS (SELECT DISTINCT a.author_id AS x, b.author_id AS y FROM m a JOIN m b ON a.paper_id = b.paper_id),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON e.x = r.y),
c AS (SELECT x AS author_id, min(y) AS component_id FROM r GROUP BY x)
SELECT author_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM c
