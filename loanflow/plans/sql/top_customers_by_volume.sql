-- Top 20 customers by application count, ties to the smaller id.
WITH c AS (
  SELECT customer_id, count(*) AS applications, sum(requested_amount::DOUBLE) AS total_requested_amount
  FROM loan_applications WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY applications DESC, customer_id ASC) AS rank FROM c)
SELECT rank::INTEGER AS rank, customer_id, applications, total_requested_amount FROM r WHERE rank <= 20
