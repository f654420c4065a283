-- uses: bars
SELECT symbol,
    lag(kline_start_time) OVER series + INTERVAL 1 MINUTE AS gap_start,
    kline_start_time - INTERVAL 1 MINUTE AS gap_end,
    date_diff('minute', gap_start, kline_start_time) AS missing_minutes
FROM bars
WINDOW series AS (PARTITION BY symbol ORDER BY kline_start_time)
QUALIFY missing_minutes > 0
