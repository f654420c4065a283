SELECT event_time, symbol, rule_name, event_date, event_hour,
    if(is_kline_closed, 3, 1) AS target_tables
FROM (
    SELECT *, unnest([
        if(epoch_us(event_time) = 0, 'missing_time', NULL),
        if(symbol = 'unknown', 'missing_symbol', NULL),
        if(length(symbol) > 20, 'long_symbol', NULL)
    ]) AS rule_name
    FROM silver_klines
)
WHERE rule_name IS NOT NULL
