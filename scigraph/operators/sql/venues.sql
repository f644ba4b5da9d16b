-- Conference series and journals stacked.
SELECT conference_series_id AS venue_id, normalized_name, display_name FROM conference_series
UNION ALL SELECT journal_id, normalized_name, display_name FROM journals
