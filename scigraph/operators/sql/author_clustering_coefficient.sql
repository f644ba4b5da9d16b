-- Local clustering coefficient in the simple co-author graph.
WITH m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations),
e AS (SELECT DISTINCT a.author_id AS x, b.author_id AS y FROM m a JOIN m b
      ON a.paper_id = b.paper_id AND a.author_id <> b.author_id),
d AS (SELECT x, count(*) AS degree FROM e GROUP BY x),
t AS (SELECT e1.x, count(*) AS tri FROM e e1 JOIN e e2 ON e1.x = e2.x AND e1.y < e2.y
      JOIN e e3 ON e3.x = e1.y AND e3.y = e2.y GROUP BY e1.x)
SELECT d.x AS author_id, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(t.tri, 0) AS BIGINT) AS triangles,
       coalesce(t.tri, 0) / (d.degree * (d.degree - 1) / 2.0) AS coefficient
FROM d LEFT JOIN t ON t.x = d.x WHERE d.degree >= 2
