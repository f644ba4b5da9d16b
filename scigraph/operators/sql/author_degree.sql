-- Distinct co-authors per author, split by lower and higher ids.
WITH m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations),
e AS (SELECT DISTINCT a.author_id AS x, b.author_id AS y FROM m a JOIN m b
      ON a.paper_id = b.paper_id AND a.author_id <> b.author_id)
SELECT x AS author_id,
       CAST(count(*) FILTER (WHERE y < x) AS BIGINT) AS lower_id_coauthors,
       CAST(count(*) FILTER (WHERE y > x) AS BIGINT) AS higher_id_coauthors,
       CAST(count(*) AS BIGINT) AS degree
FROM e GROUP BY x
