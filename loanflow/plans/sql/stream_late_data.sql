-- Each row is judged against the latest event time of strictly earlier arrivals (by ingested_at)
-- minus 60 s, and loses each of its two sliding windows that end at or before that mark.
WITH g AS (
  SELECT ingested_at, max(timestamp) AS gmax FROM loan_applications WHERE timestamp IS NOT NULL GROUP BY ingested_at),
w AS (
  SELECT ingested_at, max(gmax) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM g),
r AS (
  SELECT a.event_id, a.timestamp, a.ingested_at, epoch_us(w.prior) - 60000000 AS wm,
         epoch_us(a.timestamp) - epoch_us(a.timestamp) % 30000000 AS s1
  FROM loan_applications a JOIN w ON a.ingested_at = w.ingested_at WHERE a.timestamp IS NOT NULL)
SELECT event_id, timestamp, ingested_at,
       ((s1 + 30000000 <= wm)::INTEGER + (s1 + 60000000 <= wm)::INTEGER)::INTEGER AS windows_dropped
FROM r WHERE wm IS NOT NULL AND s1 + 30000000 <= wm
