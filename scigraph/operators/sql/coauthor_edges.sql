-- Co-author edge bag: every pair of authorship rows on a paper, larger author id first.
SELECT a.author_id AS author1, b.author_id AS author2
FROM paper_author_affiliations a
JOIN paper_author_affiliations b ON a.paper_id = b.paper_id AND a.author_id > b.author_id
