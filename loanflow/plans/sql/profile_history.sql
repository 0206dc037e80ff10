-- Each write with its validity interval; the last write of a key is current.
SELECT key, write_seq, data, written_at AS valid_from,
       lead(written_at) OVER (PARTITION BY key ORDER BY written_at, write_seq) AS valid_to,
       lead(write_seq) OVER (PARTITION BY key ORDER BY written_at, write_seq) IS NULL AS is_current
FROM profile_writes
