-- Application counts per verification outcomes and decision.
SELECT employment_verification_status, income_verification_status, automated_decision, count(*) AS applications
FROM loan_applications GROUP BY ALL
