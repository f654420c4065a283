WITH cells AS (
    UNPIVOT (
        SELECT event_date, event_hour,
            {'is_default': epoch_us(COLUMNS('.*_time')) = 0, 'number': NULL::DOUBLE} AS '\0',
            {'is_default': COLUMNS('.*(symbol|type|interval)') = 'unknown', 'number': NULL} AS '\0',
            {'is_default': COLUMNS('.*_trade_id') = -1, 'number': NULL} AS '\0',
            {'is_default': number_of_trades = 0, 'number': NULL} AS number_of_trades,
            {'is_default': NOT is_kline_closed, 'number': NULL} AS is_kline_closed,
            {
                'is_default': COLUMNS('.*(price|volume|field)') = 0,
                'number': COLUMNS('.*(price|volume|field)')
            } AS '\0'
        FROM silver_klines
    ) ON COLUMNS(* EXCLUDE (event_date, event_hour)) INTO NAME column_name VALUE cell
)
SELECT event_date, event_hour, column_name,
    count(*) AS row_count,
    count(*) FILTER (cell.is_default IS NULL) AS null_count,
    count(*) FILTER (cell.is_default) AS default_count,
    min(cell.number) FILTER (isfinite(cell.number) AND NOT cell.is_default) AS min_value,
    max(cell.number) FILTER (isfinite(cell.number) AND NOT cell.is_default) AS max_value
FROM cells
GROUP BY ALL
