WITH judged AS (
    SELECT *,
        len(list_filter([*COLUMNS('.*_price')], lambda p: p > 0 AND isfinite(p))) < 4 AS bad_price,
        len(list_filter([*COLUMNS('.*_volume')], lambda v: v >= 0 AND isfinite(v))) < 4
            AS bad_volume
    FROM silver_klines
),
rules AS (
    SELECT event_time, symbol, bad_price, bad_volume,
        NOT bad_price AND (
            open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price
        ) AS price_order,
        NOT bad_volume AND (
            taker_buy_base_asset_volume > base_asset_volume
            OR taker_buy_quote_asset_volume > quote_asset_volume
        ) AS taker_excess,
        first_trade_id >= 0 AND last_trade_id >= 0
            AND last_trade_id::HUGEINT - first_trade_id + 1 <> number_of_trades AS trade_count,
        kline_interval = '1m'
            AND epoch_us(kline_close_time) - epoch_us(kline_start_time) <> 59000000 AS bar_span,
        event_time < kline_start_time AS early_event,
        kline_symbol <> symbol AS symbol_mismatch
    FROM judged
)
SELECT event_time, symbol, rule_name
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (event_time, symbol)) INTO NAME rule_name VALUE broken)
WHERE broken
