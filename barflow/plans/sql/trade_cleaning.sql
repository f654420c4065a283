WITH delivered AS (SELECT *, count(*) AS deliveries FROM trade_ticks GROUP BY ALL),
judged AS (
    SELECT symbol, trade_id, traded_at, price,
        median(price) OVER nearby AS median_price,
        if(
            count(*) OVER nearby >= 5 AND (price > 2 * median_price OR price < median_price / 2),
            'outlier',
            'clean'
        ) AS status
    FROM delivered
    WHERE price > 0 AND isfinite(price) AND quantity > 0 AND isfinite(quantity)
    WINDOW nearby AS (
        PARTITION BY symbol ORDER BY traded_at, trade_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING
    )
),
moves AS (
    SELECT *,
        price > nullif(lag(price) OVER (PARTITION BY symbol ORDER BY traded_at, trade_id), price)
            AS is_up
    FROM judged
    WHERE status = 'clean'
),
sides AS (
    SELECT symbol, trade_id,
        last_value(is_up IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY traded_at, trade_id)
            AS side
    FROM moves
)
SELECT symbol, trade_id, d.traded_at, d.price, quantity, deliveries,
    coalesce(status, 'invalid') AS status,
    median_price,
    coalesce(d.taker_buys, side) AS taker_buys,
    d.taker_buys IS NULL AND side IS NOT NULL AS side_inferred
FROM delivered d
LEFT JOIN judged USING (symbol, trade_id)
LEFT JOIN sides USING (symbol, trade_id)
