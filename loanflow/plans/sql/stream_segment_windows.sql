-- Segment analysis as the append stream emits it; the watermark follows the enriched rows
-- (applications joined to profiles), which are also the rows the windows count.
WITH g AS (
  SELECT a.ingested_at, max(a.timestamp) AS gmax
  FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
  WHERE a.timestamp IS NOT NULL GROUP BY a.ingested_at),
w AS (SELECT ingested_at, epoch_us(max(gmax) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 60000000 AS wm FROM g),
r AS (
  SELECT a.timestamp, a.loan_purpose, a.requested_amount, p.customer_segment,
         p.financial_profile.credit_score AS credit_score, w.wm,
         epoch_us(a.timestamp) - epoch_us(a.timestamp) % 30000000 - k * 30000000 AS ws
  FROM loan_applications a JOIN w ON a.ingested_at = w.ingested_at
  JOIN customer_profiles p ON a.customer_id = p.customer_id, (VALUES (0), (1)) t(k)
  WHERE a.timestamp IS NOT NULL),
lim AS (SELECT epoch_us(max(gmax)) - 60000000 AS lim FROM g)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp((ws + 60000000) // 1000000) AS window_end,
       customer_segment, loan_purpose, count(*) AS application_count,
       avg(credit_score::DOUBLE) AS avg_credit_score, avg(requested_amount::DOUBLE) AS avg_requested_amount
FROM r, lim WHERE (wm IS NULL OR ws + 60000000 > wm) AND ws + 60000000 <= lim.lim
GROUP BY ws, customer_segment, loan_purpose
