-- Each row counts under its campaign and under its referral, when present.
WITH s AS (
  SELECT 'campaign' AS source_type, marketing_campaign_id AS source_id, customer_id, automated_decision, requested_amount
  FROM loan_applications WHERE marketing_campaign_id IS NOT NULL
  UNION ALL
  SELECT 'referral', partner_referral_id, customer_id, automated_decision, requested_amount
  FROM loan_applications WHERE partner_referral_id IS NOT NULL)
SELECT source_type, source_id, count(*) AS applications, count(DISTINCT customer_id) AS customers,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved,
       ((200 * count_if(coalesce(automated_decision = 'APPROVED', false)) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS approval_rate,
       avg(requested_amount::DOUBLE) AS avg_requested_amount
FROM s GROUP BY source_type, source_id
