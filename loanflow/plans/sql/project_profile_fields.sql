-- Profile fields lifted out of their sections, named by leaf.
SELECT customer_id, customer_segment, risk_category, churn_risk_score,
       financial_profile.employment_type AS employment_type,
       financial_profile.credit_score AS credit_score,
       financial_profile.debt_to_income_ratio AS debt_to_income_ratio,
       behavioral_metrics.investment_risk_score AS investment_risk_score
FROM customer_profiles
