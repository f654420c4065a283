-- uses: winners
WITH changes AS (
    SELECT unnest(w.silver), if(s.symbol IS NULL, 'inserted', 'updated') AS outcome
    FROM winners w
    LEFT JOIN silver_klines s ON s.event_time = w.event_time AND s.symbol = w.symbol
    WHERE s.symbol IS NULL OR (w.is_kline_closed AND NOT s.is_kline_closed)
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM silver_klines ANTI JOIN changes USING (event_time, symbol)
