-- Enriched rows in 60 s windows sliding by 30 s, per profile segment and loan purpose.
WITH e AS (
  SELECT a.timestamp, a.loan_purpose, a.requested_amount, p.customer_segment,
         p.financial_profile.credit_score AS credit_score
  FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
  WHERE a.timestamp IS NOT NULL),
w AS (
  SELECT e.*, (e.timestamp - to_microseconds(epoch_us(e.timestamp) % 30000000)
               - to_microseconds(k * 30000000)) AS window_start
  FROM e, (VALUES (0), (1)) t(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, customer_segment, loan_purpose,
       count(*) AS application_count, avg(credit_score::DOUBLE) AS avg_credit_score,
       avg(requested_amount::DOUBLE) AS avg_requested_amount
FROM w GROUP BY window_start, customer_segment, loan_purpose
