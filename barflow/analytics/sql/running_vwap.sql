-- uses: bars_with_amounts
SELECT symbol, kline_start_time, close_price,
    sum(if(contributes, base_asset_volume, 0)) OVER so_far AS day_base_volume,
    sum(if(contributes, quote_asset_volume, 0)) OVER so_far AS day_quote_volume,
    day_quote_volume / nullif(day_base_volume, 0) AS vwap,
    close_price / vwap AS close_to_vwap
FROM (
    SELECT *, base_asset_volume > 0 AND quote_asset_volume > 0 AS contributes
    FROM bars_with_amounts
)
WINDOW so_far AS (PARTITION BY symbol, kline_start_time::DATE ORDER BY kline_start_time)
