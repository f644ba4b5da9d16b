-- Mean citations of each institution's papers, relative to papers of the same field and year.
WITH c AS (SELECT paper_reference_id AS paper_id, count(DISTINCT paper_id) AS n FROM paper_references
           WHERE paper_reference_id <> paper_id GROUP BY 1),
top AS (SELECT DISTINCT l.paper_id, l.field_of_study_id FROM paper_fields_of_study l
        JOIN fields_of_study f ON f.field_of_study_id = l.field_of_study_id WHERE f.level = 0),
rated AS (SELECT p.paper_id, coalesce(c.n, 0) AS n, avg(coalesce(c.n, 0)) OVER (PARTITION BY top.field_of_study_id, p.year) AS expected
          FROM papers p JOIN top ON top.paper_id = p.paper_id LEFT JOIN c ON c.paper_id = p.paper_id WHERE p.year IS NOT NULL),
scores AS (SELECT paper_id, avg(n / expected) AS score FROM rated WHERE expected > 0 GROUP BY 1),
listed AS (SELECT DISTINCT affiliation_id, paper_id FROM paper_author_affiliations)
SELECT a.affiliation_id, count(s.score) AS papers, avg(s.score) AS impact
FROM affiliations a LEFT JOIN listed l ON l.affiliation_id = a.affiliation_id LEFT JOIN scores s ON s.paper_id = l.paper_id
GROUP BY 1
