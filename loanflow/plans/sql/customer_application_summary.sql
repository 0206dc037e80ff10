-- One row per profile with its applications' count, time span, amount and latest decision.
WITH c AS (
  SELECT customer_id, count(*) AS applications, min(timestamp) AS first_application,
         max(timestamp) AS last_application, sum(requested_amount::DOUBLE) AS total_requested_amount,
         arg_max_null(automated_decision, (timestamp, event_id)) FILTER (WHERE timestamp IS NOT NULL) AS last_decision
  FROM loan_applications WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.customer_id, p.customer_segment, coalesce(c.applications, 0) AS applications,
       c.first_application, c.last_application, c.total_requested_amount, c.last_decision
FROM customer_profiles p LEFT JOIN c ON p.customer_id = c.customer_id
