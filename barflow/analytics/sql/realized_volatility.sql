-- uses: returns
SELECT symbol,
    date_trunc('hour', kline_start_time) AS hour_start,
    count(*) AS bar_count,
    count(log_return) AS return_count,
    sqrt(sum(log_return ** 2)) AS realized_volatility,
    sqrt(sum(ln(high_price / low_price) ** 2) / (4 * ln(2))) AS range_volatility
FROM bars
LEFT JOIN returns USING (symbol, kline_start_time)
GROUP BY ALL
