-- Each trade with a usable price and quantity, once.
SELECT DISTINCT *, price * quantity AS value
FROM trade_ticks
WHERE price > 0 AND isfinite(price) AND quantity > 0 AND isfinite(quantity)
