-- 30 s tumbling windows per channel.
WITH w AS (
  SELECT a.*, a.timestamp - to_microseconds(epoch_us(a.timestamp) % 30000000) AS window_start
  FROM loan_applications a WHERE a.timestamp IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, application_channel,
       avg(application_completion_time::DOUBLE) AS avg_completion_time,
       avg(number_of_attempts::DOUBLE) AS avg_attempts,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved_count,
       count(*) AS total_applications,
       count_if(coalesce(automated_decision = 'APPROVED', false))::DOUBLE / count(*) AS approval_rate
FROM w GROUP BY window_start, application_channel
