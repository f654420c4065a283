-- uses: returns
WITH centred AS (
    SELECT *, log_return - avg(log_return) OVER (PARTITION BY symbol) AS d FROM returns
)
SELECT b.symbol,
    count(*) AS return_count,
    min(b.log_return) AS min_return,
    max(b.log_return) AS max_return,
    sqrt(avg(b.d ** 2)) AS deviation,
    avg(b.d ** 3) / deviation ** 3 AS skew,
    avg(b.d ** 4) / deviation ** 4 - 3 AS excess_kurtosis,
    coalesce(sum(a.d * b.d), 0) / sum(b.d ** 2) AS autocorrelation
FROM centred b
LEFT JOIN centred a
    ON a.symbol = b.symbol AND a.kline_start_time + INTERVAL 1 MINUTE = b.kline_start_time
GROUP BY b.symbol
HAVING return_count >= 30 AND min_return < max_return
