-- uses: returns
WITH against_market AS (
    SELECT symbol, log_return,
        avg(log_return) OVER (
            PARTITION BY kline_start_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS market_return
    FROM returns
)
SELECT symbol,
    count(*) AS minute_count,
    CASE
        WHEN stddev_pop(market_return) < 1e-12 THEN NULL
        WHEN stddev_pop(log_return) < 1e-12 THEN 0
        ELSE regr_slope(log_return, market_return)
    END AS beta,
    CASE
        WHEN least(stddev_pop(market_return), stddev_pop(log_return)) >= 1e-12
            THEN corr(log_return, market_return)
    END AS correlation
FROM against_market
WHERE market_return IS NOT NULL
GROUP BY symbol
HAVING minute_count >= 30
