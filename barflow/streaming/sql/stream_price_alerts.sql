-- uses: trades
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY traded_at, trade_id) AS n FROM trades
),
anchors AS (
    SELECT symbol, n, price, NULL::DOUBLE AS anchor_price, 0::BIGINT AS alert_number
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT a.symbol, min(t.n), arg_min(t.price, t.n), a.price, a.alert_number + 1
    FROM anchors a
    JOIN numbered t ON t.symbol = a.symbol AND t.n > a.n
    WHERE t.price / a.price >= 1.01::DOUBLE OR t.price / a.price <= 0.99::DOUBLE
    GROUP BY a.symbol, a.price, a.alert_number
)
SELECT symbol, trade_id, traded_at, price, anchor_price,
    if(price > anchor_price, 'up', 'down') AS direction,
    alert_number
FROM anchors
JOIN numbered USING (symbol, n, price)
WHERE alert_number > 0
