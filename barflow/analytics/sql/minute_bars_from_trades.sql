-- uses: trade_bars
SELECT * FROM trade_bars
