-- One row per event; each customer's rows ordered by (timestamp, event_id); gaps up to 24 h.
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM loan_applications)
  WHERE rn = 1 AND customer_id IS NOT NULL AND timestamp IS NOT NULL),
l AS (
  SELECT event_id, customer_id, timestamp,
         lag(event_id) OVER (PARTITION BY customer_id ORDER BY timestamp, event_id) AS previous_event_id,
         lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp, event_id) AS pts
  FROM d)
SELECT event_id, customer_id, timestamp, previous_event_id,
       (epoch_us(timestamp) - epoch_us(pts))::DOUBLE / 1000000 AS gap_seconds
FROM l WHERE previous_event_id IS NOT NULL AND epoch_us(timestamp) - epoch_us(pts) <= 86400000000
