-- Ticker entries with their price as a number, or null.
SELECT fetched_at, list_position, symbol,
    contains(symbol, 'USDT') AS is_candidate,
    CASE
        WHEN regexp_full_match(price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(price AS DOUBLE)
    END AS price
FROM ticker_snapshots
