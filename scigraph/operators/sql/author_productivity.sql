-- Per author: distinct papers, first-author papers, first and last year.
WITH m AS (SELECT author_id, paper_id, max(CASE WHEN author_sequence_number = 1 THEN 1 ELSE 0 END) AS f
           FROM paper_author_affiliations GROUP BY author_id, paper_id)
SELECT m.author_id, CAST(count(*) AS BIGINT) AS papers, CAST(sum(f) AS BIGINT) AS first_author_papers,
       min(p.year) AS first_year, max(p.year) AS last_year
FROM m LEFT JOIN papers p ON p.paper_id = m.paper_id GROUP BY m.author_id
