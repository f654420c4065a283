-- uses: returns
-- Every two symbols whose returns both vary over at least 30 shared minutes.
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
    count(*) AS shared_minutes,
    corr(a.log_return, b.log_return) AS correlation
FROM returns a
JOIN returns b ON a.kline_start_time = b.kline_start_time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 30
    AND min(a.log_return) < max(a.log_return)
    AND min(b.log_return) < max(b.log_return)
