-- uses: returns
SELECT kline_start_time,
    count(*) AS symbol_count,
    count(*) FILTER (close_price > earlier_close) AS rising,
    count(*) FILTER (close_price < earlier_close) AS falling,
    100 * exp(sum(avg(log_return)) OVER (ORDER BY kline_start_time)) AS index_level
FROM returns
GROUP BY kline_start_time
