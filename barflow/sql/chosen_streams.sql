-- uses: listings
-- The 100 highest-priced USDT entries of each snapshot in which all such prices are readable.
SELECT fetched_at,
    lower(symbol) || '@kline_1m' AS stream_name,
    row_number() OVER (PARTITION BY fetched_at ORDER BY price DESC, list_position) AS place
FROM listings
WHERE is_candidate
QUALIFY place <= 100 AND bool_and(price IS NOT NULL) OVER (PARTITION BY fetched_at)
