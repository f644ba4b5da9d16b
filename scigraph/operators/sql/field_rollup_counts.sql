-- Papers per field counting links to the field and to its descendants.
WITH RECURSIVE e AS (SELECT DISTINCT field_of_study_id AS p, child_field_of_study_id AS c
                     FROM field_of_study_children WHERE field_of_study_id <> child_field_of_study_id),
r(a, d) AS (SELECT p, c FROM e UNION SELECT r.a, e.c FROM r JOIN e ON e.p = r.d),
l AS (SELECT DISTINCT paper_id, field_of_study_id FROM paper_fields_of_study
      WHERE paper_id IN (SELECT paper_id FROM papers)),
t AS (SELECT paper_id, field_of_study_id FROM l
      UNION SELECT l.paper_id, r.a FROM l JOIN r ON r.d = l.field_of_study_id AND r.a <> r.d)
SELECT f.field_of_study_id,
       CAST((SELECT count(*) FROM l WHERE l.field_of_study_id = f.field_of_study_id) AS BIGINT) AS direct_papers,
       CAST((SELECT count(*) FROM t WHERE t.field_of_study_id = f.field_of_study_id) AS BIGINT) AS total_papers
FROM fields_of_study f
