-- Distinct customer ids among applications, null included.
SELECT DISTINCT customer_id FROM loan_applications
