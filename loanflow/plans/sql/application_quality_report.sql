-- One row per distinct (event_id, ingested_at, failed rule); null values fail.
WITH r AS (
  SELECT event_id, ingested_at, unnest([
    CASE WHEN customer_id IS NULL THEN 'customer_present' END,
    CASE WHEN timestamp IS NULL THEN 'time_present' END,
    CASE WHEN NOT coalesce(requested_amount::DOUBLE BETWEEN 5000 AND 500000, false) THEN 'amount_range' END,
    CASE WHEN NOT coalesce(risk_assessment_score::DOUBLE BETWEEN 1 AND 100, false) THEN 'risk_range' END,
    CASE WHEN NOT coalesce(round(identity_verification_score::DOUBLE, 2) BETWEEN 0.10 AND 1.00, false) THEN 'identity_range' END,
    CASE WHEN NOT coalesce(application_channel IN ('MOBILE_APP', 'WEB', 'BRANCH', 'PHONE', 'PARTNER'), false) THEN 'channel_domain' END,
    CASE WHEN NOT coalesce(automated_decision IN ('APPROVED', 'REJECTED', 'MANUAL_REVIEW', 'PENDING'), false) THEN 'decision_domain' END,
    CASE WHEN NOT coalesce(fraud_check_result IN ('PASS', 'FLAG', 'REVIEW', 'FAIL'), false) THEN 'fraud_domain' END
  ]) AS rule
  FROM loan_applications)
SELECT DISTINCT event_id, ingested_at, rule FROM r WHERE rule IS NOT NULL
