-- uses: listings
SELECT fetched_at, list_position, l.symbol,
    if(price > 0 AND isfinite(price), price, NULL) AS ticker_price,
    event_time AS feed_time,
    close_price AS feed_price,
    ticker_price / feed_price AS price_ratio
FROM listings l
LEFT JOIN silver_klines s
    ON s.symbol = l.symbol
    AND close_price > 0 AND isfinite(close_price)
    AND event_time BETWEEN fetched_at - INTERVAL 5 MINUTE AND fetched_at
WHERE is_candidate
QUALIFY row_number() OVER (PARTITION BY fetched_at, list_position ORDER BY event_time DESC) = 1
