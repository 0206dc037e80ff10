-- Approval rate per channel; the rounded form is half-up from the exact fraction.
SELECT application_channel, count(*) AS total,
       count_if(coalesce(automated_decision = 'APPROVED', false)) AS approved,
       count_if(coalesce(automated_decision = 'APPROVED', false))::DOUBLE / count(*) AS rate,
       ((200 * count_if(coalesce(automated_decision = 'APPROVED', false)) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS rate_rounded
FROM loan_applications GROUP BY application_channel
