-- Last write per key by (written_at, write_seq), kept byte for byte.
SELECT key, arg_max_null(customer_id, (written_at, write_seq)) AS customer_id,
       arg_max_null(data, (written_at, write_seq)) AS data
FROM profile_writes GROUP BY key
