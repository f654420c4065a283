WITH closed AS (
    SELECT *
    FROM silver_klines
    WHERE is_kline_closed AND kline_interval = '1m'
        AND year(event_time) > 1970 AND year(kline_start_time) > 1970
        AND first_trade_id >= 0 AND last_trade_id >= 0
    QUALIFY row_number() OVER (PARTITION BY symbol, kline_start_time ORDER BY event_time DESC) = 1
)
SELECT symbol, kline_start_time,
    lag(kline_start_time) OVER series AS previous_start_time,
    first_trade_id - lag(last_trade_id) OVER series - 1 AS id_difference,
    if(id_difference > 0, 'skipped', 'overlap') AS break_kind,
    previous_start_time + INTERVAL 1 MINUTE = kline_start_time AS adjacent
FROM closed
WINDOW series AS (PARTITION BY symbol ORDER BY kline_start_time)
QUALIFY id_difference <> 0
