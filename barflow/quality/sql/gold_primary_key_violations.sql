-- uses: stored_rows
SELECT table_name, event_time, symbol, count(*) AS copies
FROM stored_rows
GROUP BY ALL
HAVING copies > 1
