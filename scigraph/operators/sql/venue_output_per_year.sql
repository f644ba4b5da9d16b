-- Papers per venue and year with names.
WITH v AS (SELECT journal_id AS venue_id, 'journal' AS venue_type, year FROM papers WHERE journal_id IS NOT NULL
           UNION ALL SELECT conference_series_id, 'conference', year FROM papers WHERE conference_series_id IS NOT NULL),
c AS (SELECT venue_id, venue_type, year, count(*) AS papers FROM v GROUP BY 1, 2, 3),
n AS (SELECT journal_id AS venue_id, 'journal' AS venue_type, display_name FROM journals
      UNION ALL SELECT conference_series_id, 'conference', display_name FROM conference_series)
SELECT c.venue_id, c.venue_type, n.display_name, c.year, CAST(c.papers AS BIGINT) AS papers
FROM c LEFT JOIN n ON n.venue_id = c.venue_id AND n.venue_type = c.venue_type
