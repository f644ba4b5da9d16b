-- Papers and citations received per journal.
WITH c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references
           WHERE paper_reference_id IS NOT NULL AND paper_reference_id <> paper_id),
pc AS (SELECT paper_reference_id AS paper_id, count(*) AS n FROM c GROUP BY 1),
j AS (SELECT p.journal_id, count(*) AS papers, sum(coalesce(pc.n, 0)) AS citations
      FROM papers p LEFT JOIN pc ON pc.paper_id = p.paper_id WHERE p.journal_id IS NOT NULL GROUP BY 1)
SELECT jn.journal_id, jn.display_name, CAST(coalesce(j.papers, 0) AS BIGINT) AS papers,
       CAST(coalesce(j.citations, 0) AS BIGINT) AS citations
FROM journals jn LEFT JOIN j ON j.journal_id = jn.journal_id
