-- Per UTC event date and channel: enriched rows, risk alerts and fraud alerts.
SELECT CAST(a.timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, a.application_channel,
       count(*) AS applications,
       count_if(coalesce(a.risk_assessment_score::DOUBLE > 65.0::DOUBLE
                         AND a.requested_amount::DOUBLE > 50000.0::DOUBLE
                         AND p.financial_profile.debt_to_income_ratio::DOUBLE > 0.4::DOUBLE, false)) AS risk_alerts,
       count_if(coalesce(a.identity_verification_score::DOUBLE < 0.5::DOUBLE, false)
                OR coalesce(a.application_completion_time < 110, false)
                OR coalesce(a.fraud_check_result IN ('FLAG', 'FAIL'), false)) AS fraud_alerts
FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
WHERE a.timestamp IS NOT NULL
GROUP BY 1, 2
