-- Earliest delivery of each event_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM loan_applications)
WHERE rn = 1
