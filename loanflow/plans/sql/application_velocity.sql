-- Activity of each event's customer, device and IP address in the 24 hours (IP address: the hour) before it.
WITH once AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
e AS (SELECT *, trim(ip_address, ' ') AS ip, requested_amount::DOUBLE AS amount FROM once WHERE timestamp IS NOT NULL)
SELECT event_id, timestamp,
       CASE WHEN customer_id IS NOT NULL THEN count(*) OVER customer END AS customer_applications_24h,
       CASE WHEN customer_id IS NOT NULL THEN coalesce(sum(amount) OVER customer, 0) END AS customer_amount_24h,
       CASE WHEN device_fingerprint IS NOT NULL THEN count(*) OVER device END AS device_applications_24h,
       CASE WHEN device_fingerprint IS NOT NULL THEN count(DISTINCT customer_id) OVER device END AS device_customers_24h,
       CASE WHEN ip IS NOT NULL THEN count(*) OVER address END AS ip_applications_1h
FROM e
WINDOW customer AS (PARTITION BY customer_id ORDER BY timestamp RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       device AS (PARTITION BY device_fingerprint ORDER BY timestamp RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       address AS (PARTITION BY ip ORDER BY timestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
