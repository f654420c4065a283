-- uses: returns
WITH pairs AS (
    SELECT symbol, date_trunc('hour', kline_start_time) AS hour_start,
        earlier_move AS x, log_return AS y
    FROM returns
),
fitted AS (
    SELECT *,
        count(*) OVER earlier AS train_pairs,
        coalesce(sum(x * y) OVER earlier / nullif(sum(x * x) OVER earlier, 0), 0) AS fitted_slope
    FROM pairs
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY hour_start
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT symbol, hour_start, train_pairs,
    count(*) AS test_pairs,
    any_value(fitted_slope) AS slope,
    sqrt(avg((y - fitted_slope * x) ** 2)) AS model_rmse,
    sqrt(avg(y ** 2)) AS no_change_rmse
FROM fitted
WHERE train_pairs >= 30
GROUP BY symbol, hour_start, train_pairs
