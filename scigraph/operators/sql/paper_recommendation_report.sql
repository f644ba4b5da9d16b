-- The 20 best co-citation partners of every cited paper.
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id IS NOT NULL),
s AS (SELECT a.paper_reference_id AS seed_id, b.paper_reference_id AS paper_id, count(*) AS score
      FROM r a JOIN r b ON a.paper_id = b.paper_id AND a.paper_reference_id <> b.paper_reference_id
      WHERE b.paper_reference_id IN (SELECT paper_id FROM papers) GROUP BY 1, 2)
SELECT seed_id, paper_id, CAST(score AS BIGINT) AS score,
       CAST(row_number() OVER (PARTITION BY seed_id ORDER BY score DESC, paper_id) AS INTEGER) AS rank
FROM s QUALIFY rank <= 20
