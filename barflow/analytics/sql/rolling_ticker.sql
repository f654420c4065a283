-- uses: bars_with_amounts
SELECT symbol, kline_start_time, span_hours,
    count(*) OVER span AS bar_count,
    first_value(open_price) OVER span AS span_open,
    max(high_price) OVER span AS span_high,
    min(low_price) OVER span AS span_low,
    sum(quote_asset_volume) OVER span AS span_quote_volume,
    (sum(number_of_trades) OVER span)::BIGINT AS span_trades,
    close_price / span_open AS price_ratio
FROM (SELECT *, unnest([1, 24]) AS span_hours FROM bars_with_amounts)
WINDOW span AS (
    PARTITION BY symbol, span_hours ORDER BY kline_start_time
    RANGE BETWEEN to_minutes(60 * span_hours - 1) PRECEDING AND CURRENT ROW
)
