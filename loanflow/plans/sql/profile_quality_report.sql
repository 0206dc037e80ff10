-- One row per profile and failed rule; null values fail.
WITH r AS (
  SELECT customer_id, unnest([
    CASE WHEN NOT coalesce(financial_profile.credit_score BETWEEN 300 AND 850, false) THEN 'credit_score_range' END,
    CASE WHEN NOT coalesce(round(financial_profile.debt_to_income_ratio::DOUBLE, 2) BETWEEN 0.10 AND 0.60, false) THEN 'dti_range' END,
    CASE WHEN NOT coalesce(customer_segment IN ('Mass', 'Mass Affluent', 'Affluent', 'High Net Worth'), false) THEN 'segment_domain' END,
    CASE WHEN NOT coalesce(churn_risk_score::DOUBLE BETWEEN 0 AND 1, false) THEN 'churn_range' END,
    CASE WHEN NOT coalesce(age BETWEEN 18 AND 90, false) THEN 'age_range' END,
    CASE WHEN NOT coalesce(financial_profile.employment_type IN ('FULL_TIME', 'PART_TIME', 'SELF_EMPLOYED', 'CONTRACTOR', 'UNEMPLOYED', 'RETIRED'), false) THEN 'employment_domain' END
  ]) AS rule
  FROM customer_profiles)
SELECT customer_id, rule FROM r WHERE rule IS NOT NULL
