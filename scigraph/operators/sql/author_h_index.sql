-- Citation total and h-index over each author's distinct papers.
WITH c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references
           WHERE paper_reference_id IS NOT NULL AND paper_reference_id <> paper_id),
pc AS (SELECT paper_reference_id AS paper_id, count(*) AS n FROM c GROUP BY 1),
m AS (SELECT DISTINCT paper_id, author_id FROM paper_author_affiliations),
x AS (SELECT m.author_id, coalesce(pc.n, 0) AS n,
             row_number() OVER (PARTITION BY m.author_id ORDER BY coalesce(pc.n, 0) DESC) AS r
      FROM m LEFT JOIN pc ON pc.paper_id = m.paper_id)
SELECT author_id, CAST(sum(n) AS BIGINT) AS total_citations,
       CAST(count(*) FILTER (WHERE n >= r) AS INTEGER) AS h_index
FROM x GROUP BY author_id
