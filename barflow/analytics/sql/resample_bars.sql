-- uses: bars_with_amounts
SELECT symbol, width_minutes,
    time_bucket(to_minutes(width_minutes), kline_start_time) AS period_start,
    arg_min(open_price, kline_start_time) AS open_price,
    arg_max(close_price, kline_start_time) AS close_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    sum(number_of_trades)::BIGINT AS number_of_trades,
    sum(COLUMNS('.*_volume')) AS '\0',
    count(*) AS bar_count,
    count(*) = width_minutes AS complete
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM bars_with_amounts)
GROUP BY symbol, width_minutes, period_start
