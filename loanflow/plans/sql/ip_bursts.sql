-- Trimmed IP addresses with 5+ rows in a 10-minute tumbling window.
WITH r AS (
  SELECT trim(ip_address) AS ip_address,
         timestamp - to_microseconds(epoch_us(timestamp) % 600000000) AS window_start, customer_id
  FROM loan_applications WHERE ip_address IS NOT NULL AND timestamp IS NOT NULL)
SELECT ip_address, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS applications, count(DISTINCT customer_id) AS customers
FROM r GROUP BY ip_address, window_start HAVING count(*) >= 5
