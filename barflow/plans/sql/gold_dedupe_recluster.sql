-- uses: stored_rows
SELECT table_name, symbol,
    count(*) AS rows_before,
    count(DISTINCT event_time) AS rows_after,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM stored_rows
GROUP BY ALL
