-- uses: bars
-- Bars with their trade count and volumes; missing and impossible ones count 0.
SELECT bars.*,
    if(number_of_trades >= 0, number_of_trades, 0) AS number_of_trades,
    if(COLUMNS('.*_volume') >= 0 AND isfinite(COLUMNS('.*_volume')), COLUMNS('.*_volume'), 0)
        AS '\0'
FROM bars
LEFT JOIN (SELECT DISTINCT * FROM trade_tracks) USING (event_time, symbol)
