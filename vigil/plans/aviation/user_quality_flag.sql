-- Airports with M where the name is missing.
SELECT *, CASE WHEN coalesce(name, '') = '' THEN 'M' END AS qa_name FROM airports
