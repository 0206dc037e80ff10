-- Devices seen with two or more distinct customers.
SELECT device_fingerprint, count(DISTINCT customer_id) AS customers, count(*) AS applications,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM loan_applications WHERE device_fingerprint IS NOT NULL
GROUP BY device_fingerprint HAVING count(DISTINCT customer_id) >= 2
