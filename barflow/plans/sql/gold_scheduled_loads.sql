WITH schedule AS (
    SELECT addressed::DATE AS event_date, hour(addressed)::INTEGER AS event_hour,
        count(*) AS run_count,
        last(run_id ORDER BY started_at, run_id) AS last_run_id
    FROM (
        SELECT *, timezone('Asia/Ho_Chi_Minh', started_at - INTERVAL 1 HOUR) AS addressed
        FROM load_runs
    )
    GROUP BY ALL
)
SELECT event_date, event_hour, run_count, last_run_id,
    count(*) FILTER (length(symbol) <= 20 AND is_kline_closed) AS state_rows,
    count(*) FILTER (length(symbol) <= 20) AS trade_rows,
    count(*) FILTER (length(symbol) <= 20 AND is_kline_closed) AS data_rows,
    count(*) FILTER (length(symbol) > 20) AS rejected_rows
FROM schedule
LEFT JOIN silver_klines USING (event_date, event_hour)
GROUP BY ALL
