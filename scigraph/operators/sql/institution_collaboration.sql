-- Papers listing both institutions of a pair.
WITH m AS (SELECT DISTINCT paper_id, affiliation_id FROM paper_author_affiliations WHERE affiliation_id IS NOT NULL)
SELECT a.affiliation_id AS affiliation1, b.affiliation_id AS affiliation2, CAST(count(*) AS BIGINT) AS papers
FROM m a JOIN m b ON a.paper_id = b.paper_id AND a.affiliation_id < b.affiliation_id
GROUP BY 1, 2
