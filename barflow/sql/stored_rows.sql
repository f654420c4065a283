-- The rows of the three warehouse tables, with null for the columns that a table lacks.
SELECT table_name, event_time, symbol, is_kline_closed, kline_start_time, kline_close_time,
    COLUMNS('.*_price'),
    COLUMNS('.*_trade_id|number_of_trades')::DECIMAL(38, 0) AS '\0',
    COLUMNS('.*_volume')
FROM (
    SELECT 'state_tracks' AS table_name, * FROM state_tracks
    UNION ALL BY NAME
    SELECT 'trade_tracks' AS table_name, * FROM trade_tracks
    UNION ALL BY NAME
    SELECT 'data_tracks' AS table_name, * FROM data_tracks
)
