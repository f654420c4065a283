-- uses: bars
WITH RECURSIVE steps AS (
    SELECT symbol, kline_start_time,
        row_number() OVER series AS n,
        lag(close_price) OVER series AS p,
        greatest(close_price - p, 0) AS gain,
        greatest(p - close_price, 0) AS loss,
        greatest(high_price, low_price, p) - least(high_price, low_price, p) AS true_range
    FROM bars
    WINDOW series AS (PARTITION BY symbol ORDER BY kline_start_time)
),
smoothed AS (
    SELECT symbol, max(n) AS n, max(kline_start_time) AS kline_start_time,
        avg(gain) AS gain, avg(loss) AS loss, avg(true_range) AS true_range
    FROM steps
    WHERE steps.n BETWEEN 2 AND 15
    GROUP BY symbol
    HAVING count(*) = 14
    UNION ALL
    SELECT b.symbol, b.n, b.kline_start_time, (13 * a.gain + b.gain) / 14,
        (13 * a.loss + b.loss) / 14, (13 * a.true_range + b.true_range) / 14
    FROM smoothed a
    JOIN steps b ON b.symbol = a.symbol AND b.n = a.n + 1
)
SELECT symbol, kline_start_time,
    if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi,
    true_range AS average_true_range
FROM smoothed
