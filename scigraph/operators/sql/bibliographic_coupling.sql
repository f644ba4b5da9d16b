-- For each citing paper, the 20 papers sharing most references (at least 2).
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id IS NOT NULL),
s AS (SELECT a.paper_id AS p, b.paper_id AS q, count(*) AS shared
      FROM r a JOIN r b ON a.paper_reference_id = b.paper_reference_id AND a.paper_id <> b.paper_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p AS paper_id, q AS coupled_id, CAST(shared AS BIGINT) AS shared,
       CAST(row_number() OVER (PARTITION BY p ORDER BY shared DESC, q) AS INTEGER) AS rank
FROM s QUALIFY rank <= 20
