-- Per customer, segment, employment type and purpose over applications joined to profiles.
-- The rounded rate uses integer arithmetic: half-up from the exact fraction.
WITH e AS (
  SELECT a.customer_id, p.customer_segment, p.financial_profile.employment_type AS employment_type,
         a.loan_purpose, a.risk_assessment_score::DOUBLE AS rs,
         p.financial_profile.credit_score::DOUBLE AS cs, a.requested_amount::DOUBLE AS ra,
         p.behavioral_metrics.investment_risk_score::DOUBLE AS ir, p.churn_risk_score::DOUBLE AS cr,
         coalesce(a.automated_decision = 'APPROVED', false) AS ok
  FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id)
SELECT customer_id, customer_segment, employment_type, loan_purpose,
       count(*) AS applications_count,
       avg(rs) AS avg_risk_score, avg(cs) AS avg_credit_score, avg(ra) AS avg_requested_amount,
       avg(ir) AS avg_investment_risk, avg(cr) AS avg_churn_risk,
       ((200 * count_if(ok) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS approval_rate,
       CASE WHEN avg(rs) > 70 THEN 'high_risk' WHEN avg(rs) > 50 THEN 'medium_risk' ELSE 'low_risk' END AS risk_segment
FROM e
GROUP BY customer_id, customer_segment, employment_type, loan_purpose
