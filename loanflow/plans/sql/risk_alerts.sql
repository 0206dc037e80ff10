-- Applications over 65 risk, over 50000 requested, from a profile with debt-to-income over 0.4.
-- FLOAT values are widened to DOUBLE before comparing, so a stored 0.40 passes.
SELECT a.event_id, a.timestamp, p.risk_category, a.automated_decision, a.risk_assessment_score,
       p.financial_profile.credit_score AS credit_score, a.requested_amount,
       p.financial_profile.debt_to_income_ratio AS debt_to_income_ratio
FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
WHERE a.risk_assessment_score::DOUBLE > 65.0::DOUBLE
  AND a.requested_amount::DOUBLE > 50000.0::DOUBLE
  AND p.financial_profile.debt_to_income_ratio::DOUBLE > 0.4::DOUBLE
