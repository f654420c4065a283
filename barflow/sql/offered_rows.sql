-- Each silver row once per warehouse table that it is meant for, in that table's types.
SELECT table_name,
    timezone('Asia/Ho_Chi_Minh', s.event_time) AS event_time,
    symbol,
    if(table_name = 'state_tracks', s.is_kline_closed, NULL) AS is_kline_closed,
    if(is_data, timezone('Asia/Ho_Chi_Minh', s.kline_start_time), NULL) AS kline_start_time,
    if(is_data, timezone('Asia/Ho_Chi_Minh', s.kline_close_time), NULL) AS kline_close_time,
    if(is_data, COLUMNS('.*_price'), NULL) AS '\0',
    if(is_trade, COLUMNS('.*_trade_id|number_of_trades'), NULL)::DECIMAL(38, 0) AS '\0',
    if(is_trade, COLUMNS('.*_volume'), NULL) AS '\0',
    if(is_data, s.ignore_field::VARCHAR, NULL) AS ignore_field,
    event_date,
    event_hour,
    length(symbol) > 20 AS rejected
FROM silver_klines s
JOIN (
    VALUES ('state_tracks', false, false), ('trade_tracks', true, false),
        ('data_tracks', false, true)
) AS tables (table_name, is_trade, is_data) ON is_trade OR s.is_kline_closed
