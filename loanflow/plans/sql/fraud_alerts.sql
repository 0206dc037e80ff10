-- Weak identity (< 0.5), fast completion (< 110 s) or a FLAG / FAIL check; exact text match.
SELECT a.event_id, a.timestamp, a.fraud_check_result, a.identity_verification_score,
       a.device_fingerprint, a.ip_address, p.customer_id, a.geo_location, a.application_completion_time
FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
WHERE coalesce(a.identity_verification_score::DOUBLE < 0.5::DOUBLE, false)
   OR coalesce(a.application_completion_time < 110, false)
   OR coalesce(a.fraud_check_result IN ('FLAG', 'FAIL'), false)
