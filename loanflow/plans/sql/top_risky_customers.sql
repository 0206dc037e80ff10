-- Top 10 customers by mean risk score per segment, among customers with 3+ enriched rows.
WITH c AS (
  SELECT p.customer_segment, a.customer_id, count(*) AS applications,
         avg(a.risk_assessment_score::DOUBLE) AS avg_risk_score
  FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
  GROUP BY p.customer_segment, a.customer_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_segment ORDER BY avg_risk_score DESC, customer_id ASC) AS rank
  FROM c WHERE applications >= 3 AND avg_risk_score IS NOT NULL)
SELECT customer_segment, rank::INTEGER AS rank, customer_id, applications, avg_risk_score FROM r WHERE rank <= 10
