-- uses: typed_records
SELECT topic_partition, log_offset, logged_at,
    coalesce(envelope_defect, 'bad_number') AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM typed_records
WHERE origin = 'topic' AND (envelope_defect IS NOT NULL OR has_bad_number)
