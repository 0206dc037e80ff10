-- Daily band per customer; changed compares with the previous day that had rows.
WITH d AS (
  SELECT customer_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS applications,
         avg(risk_assessment_score::DOUBLE) AS avg_risk_score
  FROM loan_applications WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT *, CASE WHEN avg_risk_score > 70 THEN 'high_risk' WHEN avg_risk_score > 50 THEN 'medium_risk'
                 ELSE 'low_risk' END AS risk_segment FROM d)
SELECT customer_id, event_date, applications, avg_risk_score, risk_segment,
       risk_segment <> lag(risk_segment) OVER (PARTITION BY customer_id ORDER BY event_date) AS changed
FROM b
