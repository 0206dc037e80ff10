-- Approval rate per cosigner presence and purpose.
SELECT cosigner_present, loan_purpose, count(*) AS applications,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved,
       count_if(coalesce(automated_decision = 'APPROVED', false))::DOUBLE / count(*) AS approval_rate
FROM loan_applications GROUP BY cosigner_present, loan_purpose
