-- Per paper: citations, those with a citing sentence, and the citing sentences.
WITH c AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_references WHERE paper_reference_id <> paper_id),
s AS (SELECT paper_id, paper_reference_id, count(DISTINCT citation_context) AS n FROM paper_citation_contexts
      WHERE NOT regexp_full_match(citation_context, ' *') GROUP BY 1, 2)
SELECT p.paper_id, count(c.paper_id) AS citations, count(s.n) AS citations_with_context,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS contexts
FROM papers p LEFT JOIN c ON c.paper_reference_id = p.paper_id
LEFT JOIN s ON s.paper_id = c.paper_id AND s.paper_reference_id = c.paper_reference_id
GROUP BY 1
