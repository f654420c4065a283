-- uses: returns
WITH slopes AS (
    SELECT symbol,
        coalesce(sum(earlier_move * log_return) / nullif(sum(earlier_move ** 2), 0), 0) AS fitted
    FROM returns
    GROUP BY ROLLUP (symbol)
    HAVING count(*) >= 30 OR symbol IS NULL
),
closed AS (
    SELECT *, (SELECT fitted FROM slopes WHERE slopes.symbol IS NULL) AS pooled
    FROM silver_klines
    WHERE is_kline_closed AND kline_interval = '1m'
        AND open_price > 0 AND isfinite(open_price) AND close_price > 0 AND isfinite(close_price)
)
SELECT event_time, symbol,
    fitted IS NOT NULL AS own_model,
    coalesce(fitted, pooled) AS slope,
    close_price * (close_price / open_price) ** slope AS predicted_close
FROM closed
LEFT JOIN slopes USING (symbol)
