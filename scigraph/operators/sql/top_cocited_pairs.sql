-- The 50 most co-cited pairs, ties by ids.
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id IS NOT NULL),
s AS (SELECT a.paper_reference_id AS reference_id, b.paper_reference_id AS co_reference_id, count(*) AS score
      FROM r a JOIN r b ON a.paper_id = b.paper_id AND a.paper_reference_id < b.paper_reference_id GROUP BY 1, 2)
SELECT reference_id, co_reference_id, CAST(score AS BIGINT) AS score,
       CAST(row_number() OVER (ORDER BY score DESC, reference_id, co_reference_id) AS INTEGER) AS rank
FROM s QUALIFY rank <= 50
