-- Mean risk score and band per customer id (null id is one row).
SELECT customer_id, avg(risk_assessment_score::DOUBLE) AS avg_risk_score,
       CASE WHEN avg(risk_assessment_score::DOUBLE) > 70 THEN 'high_risk'
            WHEN avg(risk_assessment_score::DOUBLE) > 50 THEN 'medium_risk' ELSE 'low_risk' END AS risk_segment
FROM loan_applications GROUP BY customer_id
