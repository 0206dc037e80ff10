-- Share of each decision within its channel.
SELECT application_channel, automated_decision, count(*) AS applications,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY application_channel) AS share
FROM loan_applications GROUP BY application_channel, automated_decision
