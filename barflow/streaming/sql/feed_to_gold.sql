-- uses: typed_records
WITH best AS (
    SELECT unnest(silver)
    FROM typed_records
    WHERE origin = 'feed' AND envelope_defect IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, event_time ORDER BY is_kline_closed DESC, event_ms DESC, frame_id
    ) = 1
)
SELECT timezone('Asia/Ho_Chi_Minh', event_time) AS event_time, symbol, is_kline_closed,
    timezone('Asia/Ho_Chi_Minh', COLUMNS('kline_.*_time')) AS '\0',
    COLUMNS('.*_price'),
    COLUMNS('.*_trade_id|number_of_trades')::DECIMAL(38, 0) AS '\0',
    COLUMNS('.*_volume')
FROM best
WHERE is_kline_closed AND length(symbol) <= 20
