-- Per customer among enriched rows: volume, alerts, distinct devices, first/last time, band.
SELECT a.customer_id, count(*) AS applications,
       count_if(coalesce(a.risk_assessment_score::DOUBLE > 65.0::DOUBLE
                         AND a.requested_amount::DOUBLE > 50000.0::DOUBLE
                         AND p.financial_profile.debt_to_income_ratio::DOUBLE > 0.4::DOUBLE, false)) AS risk_alerts,
       count_if(coalesce(a.identity_verification_score::DOUBLE < 0.5::DOUBLE, false)
                OR coalesce(a.application_completion_time < 110, false)
                OR coalesce(a.fraud_check_result IN ('FLAG', 'FAIL'), false)) AS fraud_alerts,
       count(DISTINCT a.device_fingerprint) AS distinct_devices,
       min(a.timestamp) AS first_application, max(a.timestamp) AS last_application,
       avg(a.risk_assessment_score::DOUBLE) AS avg_risk_score,
       CASE WHEN avg(a.risk_assessment_score::DOUBLE) > 70 THEN 'high_risk'
            WHEN avg(a.risk_assessment_score::DOUBLE) > 50 THEN 'medium_risk' ELSE 'low_risk' END AS risk_segment
FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
GROUP BY a.customer_id
