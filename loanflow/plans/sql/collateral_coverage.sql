-- Mean collateral value over requested amount per purpose and collateral type.
SELECT loan_purpose, collateral_type, count(*) AS applications, count(collateral_value) AS valued,
       avg(CASE WHEN collateral_value IS NOT NULL AND requested_amount IS NOT NULL AND requested_amount > 0
                THEN collateral_value::DOUBLE / requested_amount::DOUBLE END) AS avg_coverage
FROM loan_applications GROUP BY loan_purpose, collateral_type
