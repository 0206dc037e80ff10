-- The rows printed by the console stream: sliding-minute statistics as the append stream emits them.
WITH g AS (SELECT ingested_at, max(timestamp) AS gmax FROM loan_applications WHERE timestamp IS NOT NULL GROUP BY ingested_at),
w AS (SELECT ingested_at, epoch_us(max(gmax) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 60000000 AS wm FROM g),
r AS (
  SELECT a.*, w.wm, epoch_us(a.timestamp) - epoch_us(a.timestamp) % 30000000 - k * 30000000 AS ws
  FROM loan_applications a JOIN w ON a.ingested_at = w.ingested_at, (VALUES (0), (1)) t(k)
  WHERE a.timestamp IS NOT NULL),
lim AS (SELECT epoch_us(max(timestamp)) - 60000000 AS lim FROM loan_applications)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp((ws + 60000000) // 1000000) AS window_end,
       application_channel, count(*) AS total_applications,
       sum(requested_amount::DOUBLE) AS total_requested_amount, avg(requested_amount::DOUBLE) AS avg_requested_amount,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved_count
FROM r, lim WHERE (wm IS NULL OR ws + 60000000 > wm) AND ws + 60000000 <= lim.lim
GROUP BY ws, application_channel
