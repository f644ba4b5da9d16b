-- Nested paper records, all but the abstracts, which SQL cannot rebuild plainly.
WITH people AS (
  SELECT l.paper_id, l.author_sequence_number AS seq, l.author_id, min(l.original_author) AS name,
         list(DISTINCT {'id': a.affiliation_id, 'name': a.display_name}) FILTER (a.affiliation_id IS NOT NULL) AS places
  FROM paper_author_affiliations l LEFT JOIN affiliations a ON a.affiliation_id = l.affiliation_id GROUP BY 1, 2, 3),
authors AS (
  SELECT paper_id, list({'author_id': author_id, 'name': name,
                         'affiliations': list_transform(list_sort(coalesce(places, [])), lambda x: x.name)} ORDER BY seq, author_id) AS authors
  FROM people GROUP BY 1),
scored AS (SELECT paper_id, field_of_study_id AS id, max(score) FILTER (NOT isnan(score)) AS score FROM paper_fields_of_study GROUP BY 1, 2),
fields AS (SELECT s.paper_id, list(f.display_name ORDER BY s.score DESC NULLS LAST, s.id) AS fields
           FROM scored s JOIN fields_of_study f ON f.field_of_study_id = s.id GROUP BY 1),
cited AS (SELECT paper_id, list(DISTINCT paper_reference_id ORDER BY paper_reference_id) AS refs
          FROM paper_references WHERE paper_reference_id <> paper_id GROUP BY 1)
SELECT p.paper_id, p.original_title AS title, p.year, coalesce(j.display_name, s.display_name) AS venue,
       coalesce(authors.authors, []) AS authors, coalesce(fields.fields, []) AS fields, coalesce(cited.refs, []) AS "references"
FROM papers p LEFT JOIN journals j ON j.journal_id = p.journal_id
LEFT JOIN conference_series s ON s.conference_series_id = p.conference_series_id
LEFT JOIN authors ON authors.paper_id = p.paper_id LEFT JOIN fields ON fields.paper_id = p.paper_id
LEFT JOIN cited ON cited.paper_id = p.paper_id
