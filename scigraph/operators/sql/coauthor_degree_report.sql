-- Number of authors per distinct co-author count.
WITH m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations),
e AS (SELECT DISTINCT a.author_id AS x, b.author_id AS y FROM m a JOIN m b
      ON a.paper_id = b.paper_id AND a.author_id <> b.author_id),
d AS (SELECT x, count(*) AS degree FROM e GROUP BY x)
SELECT CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS authors FROM d GROUP BY degree
