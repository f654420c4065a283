-- uses: trades
-- One bar per symbol and minute that has a trade.
SELECT symbol,
    time_bucket(INTERVAL 1 MINUTE, traded_at) AS kline_start_time,
    first(price ORDER BY traded_at, trade_id) AS open_price,
    last(price ORDER BY traded_at, trade_id) AS close_price,
    max(price) AS high_price,
    min(price) AS low_price,
    first(trade_id ORDER BY traded_at, trade_id) AS first_trade_id,
    last(trade_id ORDER BY traded_at, trade_id) AS last_trade_id,
    count(*) AS number_of_trades,
    sum(quantity) AS base_asset_volume,
    sum(value) AS quote_asset_volume,
    sum(if(taker_buys, quantity, 0)) AS taker_buy_base_asset_volume,
    sum(if(taker_buys, value, 0)) AS taker_buy_quote_asset_volume
FROM trades
GROUP BY ALL
