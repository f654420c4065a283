-- uses: offered_rows
WITH run AS (
    SELECT timezone('Asia/Ho_Chi_Minh', max(started_at) - INTERVAL 1 HOUR) AS addressed
    FROM load_runs
)
SELECT * EXCLUDE (event_date, event_hour, rejected)
FROM offered_rows
SEMI JOIN run ON event_date = addressed::DATE AND event_hour = hour(addressed)
WHERE NOT rejected
