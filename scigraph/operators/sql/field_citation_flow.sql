-- Citations between top-level fields of the citing and the cited paper.
WITH c AS (SELECT DISTINCT r.paper_id, r.paper_reference_id FROM paper_references r
           WHERE r.paper_reference_id IS NOT NULL AND r.paper_reference_id <> r.paper_id
             AND r.paper_id IN (SELECT paper_id FROM papers)
             AND r.paper_reference_id IN (SELECT paper_id FROM papers)),
t AS (SELECT DISTINCT l.paper_id, l.field_of_study_id FROM paper_fields_of_study l
      JOIN fields_of_study f ON f.field_of_study_id = l.field_of_study_id WHERE f.level = 0)
SELECT a.field_of_study_id AS citing_field_id, b.field_of_study_id AS cited_field_id,
       CAST(count(*) AS BIGINT) AS citations
FROM c JOIN t a ON a.paper_id = c.paper_id JOIN t b ON b.paper_id = c.paper_reference_id GROUP BY 1, 2
