-- 30 s channel metrics as the append stream emits them (one window per row; see the sliding form).
WITH g AS (SELECT ingested_at, max(timestamp) AS gmax FROM loan_applications WHERE timestamp IS NOT NULL GROUP BY ingested_at),
w AS (SELECT ingested_at, epoch_us(max(gmax) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 60000000 AS wm FROM g),
r AS (
  SELECT a.*, w.wm, epoch_us(a.timestamp) - epoch_us(a.timestamp) % 30000000 AS ws
  FROM loan_applications a JOIN w ON a.ingested_at = w.ingested_at WHERE a.timestamp IS NOT NULL),
lim AS (SELECT epoch_us(max(timestamp)) - 60000000 AS lim FROM loan_applications)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp((ws + 30000000) // 1000000) AS window_end,
       application_channel, avg(application_completion_time::DOUBLE) AS avg_completion_time,
       avg(number_of_attempts::DOUBLE) AS avg_attempts,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved_count, count(*) AS total_applications,
       count_if(coalesce(automated_decision = 'APPROVED', false))::DOUBLE / count(*) AS approval_rate
FROM r, lim WHERE (wm IS NULL OR ws + 30000000 > wm) AND ws + 30000000 <= lim.lim
GROUP BY ws, application_channel
