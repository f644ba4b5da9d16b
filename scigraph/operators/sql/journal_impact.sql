-- Citations of a year to each journal's papers of the two years before, per such paper.
WITH own AS (SELECT p.paper_id, p.journal_id, p.year FROM papers p SEMI JOIN journals j ON j.journal_id = p.journal_id
             WHERE p.year IS NOT NULL),
years AS (SELECT DISTINCT year FROM papers WHERE year IS NOT NULL),
recent AS (SELECT own.journal_id, years.year, count(*) AS papers
           FROM own JOIN years ON years.year IN (own.year + 1, own.year + 2) GROUP BY 1, 2),
c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references),
cited AS (SELECT own.journal_id, p.year, count(*) AS n
          FROM c JOIN papers p ON p.paper_id = c.paper_id JOIN own ON own.paper_id = c.paper_reference_id
          WHERE p.year IN (own.year + 1, own.year + 2) GROUP BY 1, 2)
SELECT r.journal_id, r.year, r.papers, coalesce(cited.n, 0) AS citations, coalesce(cited.n, 0) / r.papers AS impact
FROM recent r LEFT JOIN cited ON cited.journal_id = r.journal_id AND cited.year = r.year
