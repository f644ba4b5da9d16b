-- Distinct citations whose two papers exist.
SELECT DISTINCT r.paper_id, r.paper_reference_id FROM paper_references r
WHERE r.paper_reference_id IS NOT NULL AND r.paper_reference_id <> r.paper_id
  AND r.paper_id IN (SELECT paper_id FROM papers) AND r.paper_reference_id IN (SELECT paper_id FROM papers)
