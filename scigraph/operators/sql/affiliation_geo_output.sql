-- Distinct papers per 10-degree cell of their institutions, per year.
WITH c AS (SELECT DISTINCT m.paper_id,
                  CAST(floor(a.latitude / 10) * 10 AS INTEGER) AS lat_cell,
                  CAST(floor(a.longitude / 10) * 10 AS INTEGER) AS lon_cell
           FROM paper_author_affiliations m JOIN affiliations a ON a.affiliation_id = m.affiliation_id
           WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL)
SELECT lat_cell, lon_cell, p.year, CAST(count(*) AS BIGINT) AS papers
FROM c JOIN papers p ON p.paper_id = c.paper_id GROUP BY 1, 2, 3
