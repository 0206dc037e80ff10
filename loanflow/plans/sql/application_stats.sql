-- 60 s windows sliding by 30 s: each timed row lands in the two windows that contain it.
WITH w AS (
  SELECT a.*, (a.timestamp - to_microseconds(epoch_us(a.timestamp) % 30000000)
               - to_microseconds(k * 30000000)) AS window_start
  FROM loan_applications a, (VALUES (0), (1)) t(k)
  WHERE a.timestamp IS NOT NULL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, application_channel,
       count(*) AS total_applications, sum(requested_amount::DOUBLE) AS total_requested_amount,
       avg(requested_amount::DOUBLE) AS avg_requested_amount,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved_count
FROM w GROUP BY window_start, application_channel
