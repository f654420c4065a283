-- uses: offered_rows
SELECT table_name, symbol,
    count(*) AS row_count,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM offered_rows
WHERE NOT rejected
GROUP BY ALL
