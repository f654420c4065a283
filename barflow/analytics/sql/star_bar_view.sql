SELECT event_time, symbol,
    d.symbol IS NOT NULL AS has_data,
    t.symbol IS NOT NULL AS has_trade,
    kline_start_time, kline_close_time, COLUMNS('.*_price'),
    first_trade_id, last_trade_id, number_of_trades, COLUMNS('.*_volume')
FROM (SELECT DISTINCT event_time, symbol FROM state_tracks WHERE is_kline_closed)
LEFT JOIN (SELECT DISTINCT * FROM data_tracks) d USING (event_time, symbol)
LEFT JOIN (SELECT DISTINCT * FROM trade_tracks) t USING (event_time, symbol)
