-- Profile version in force at the event time: latest write not after it, ties to the greatest write_seq.
WITH v AS (
  SELECT key, write_seq, written_at AS valid_from,
         lead(written_at) OVER (PARTITION BY key ORDER BY written_at, write_seq) AS valid_to,
         CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
  FROM profile_writes)
SELECT a.event_id, a.ingested_at, a.customer_id, a.timestamp, v.write_seq AS profile_write_seq,
       json_extract_string(v.doc, '$.customer_segment') AS customer_segment,
       TRY_CAST(json_extract_string(v.doc, '$.financial_profile.credit_score') AS INTEGER) AS credit_score,
       TRY_CAST(json_extract_string(v.doc, '$.financial_profile.debt_to_income_ratio') AS FLOAT) AS debt_to_income_ratio
FROM loan_applications a
LEFT JOIN v ON v.key = 'customer:' || a.customer_id::VARCHAR
  AND v.valid_from <= a.timestamp AND (v.valid_to IS NULL OR a.timestamp < v.valid_to)
