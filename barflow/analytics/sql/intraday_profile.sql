-- uses: bars_with_amounts
SELECT symbol,
    hour(kline_start_time)::INTEGER AS hour_of_day,
    count(*) AS bar_count,
    count(DISTINCT kline_start_time::DATE) AS day_count,
    avg(number_of_trades) AS mean_trades,
    avg(quote_asset_volume) AS mean_quote_volume,
    mean_quote_volume / nullif(any_value(usual_volume), 0) AS relative_volume,
    median(high_price / low_price) AS median_range
FROM (
    SELECT *, avg(quote_asset_volume) OVER (PARTITION BY symbol) AS usual_volume
    FROM bars_with_amounts
)
GROUP BY symbol, hour_of_day
