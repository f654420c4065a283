-- uses: typed_records
SELECT frame_id, received_at, message,
    if(json_type(message, '$.s') = 'VARCHAR', symbol, NULL) AS symbol,
    event_ms
FROM typed_records
WHERE origin = 'feed' AND list_contains(json_keys(message), 'k')
