-- Credit score rounded down to a multiple of 50, per band and purpose.
SELECT (p.financial_profile.credit_score - ((p.financial_profile.credit_score % 50) + 50) % 50)::INTEGER AS credit_band,
       a.loan_purpose, count(*) AS applications,
       avg(a.proposed_interest_rate::DOUBLE) AS avg_interest_rate,
       avg(a.requested_amount::DOUBLE) AS avg_requested_amount,
       ((200 * count_if(coalesce(a.automated_decision = 'APPROVED', false)) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS approval_rate
FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
GROUP BY 1, 2
