-- Ancestor-descendant pairs with their shortest distance.
WITH RECURSIVE e AS (SELECT DISTINCT field_of_study_id AS p, child_field_of_study_id AS c
                     FROM field_of_study_children WHERE field_of_study_id <> child_field_of_study_id),
r(a, d, dist) AS (SELECT p, c, 1 FROM e
                  UNION SELECT r.a, e.c, r.dist + 1 FROM r JOIN e ON e.p = r.d WHERE r.dist < 64)
SELECT a AS ancestor_id, d AS descendant_id, CAST(min(dist) AS INTEGER) AS distance
FROM r WHERE a <> d GROUP BY 1, 2
