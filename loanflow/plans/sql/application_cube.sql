-- All eight groupings of channel, purpose and segment, with flags marking subtotal columns.
SELECT a.application_channel, a.loan_purpose, p.customer_segment,
       grouping(a.application_channel) = 1 AS all_channels,
       grouping(a.loan_purpose) = 1 AS all_purposes,
       grouping(p.customer_segment) = 1 AS all_segments,
       count(*) AS application_count,
       count_if(coalesce(a.automated_decision = 'APPROVED', false)) AS approved_count,
       sum(a.requested_amount::DOUBLE) AS total_requested_amount
FROM loan_applications a JOIN customer_profiles p ON a.customer_id = p.customer_id
GROUP BY CUBE (a.application_channel, a.loan_purpose, p.customer_segment)
