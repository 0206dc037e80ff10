-- Arrival lag (ingested_at - timestamp, seconds) per UTC hour and channel.
WITH l AS (
  SELECT timestamp - to_microseconds(epoch_us(timestamp) % 3600000000) AS hour_start, application_channel,
         (epoch_us(ingested_at) - epoch_us(timestamp))::DOUBLE / 1000000 AS lag
  FROM loan_applications WHERE timestamp IS NOT NULL)
SELECT hour_start, application_channel, count(*) AS rows, count_if(lag > 60) AS late_rows,
       max(lag) AS max_lag_seconds, count_if(lag > 60)::DOUBLE / count(*) AS late_share
FROM l GROUP BY hour_start, application_channel
