-- uses: bars
WITH prices AS (
    SELECT symbol,
        time_bucket(INTERVAL 15 MINUTE, kline_start_time) AS period_start,
        arg_min(open_price, kline_start_time) AS opening,
        arg_max(close_price, kline_start_time) AS closing
    FROM bars
    GROUP BY ALL
),
periods AS (
    SELECT period_start, lag(period_start) OVER (ORDER BY period_start) AS previous_start
    FROM (SELECT DISTINCT period_start FROM prices)
),
holdings AS (
    SELECT symbol,
        p.period_start + INTERVAL 15 MINUTE AS held_at,
        closing AS paid,
        1 / ceil(count(*) OVER rivals / 10) AS weight
    FROM prices p
    WINDOW rivals AS (PARTITION BY period_start)
    QUALIFY row_number() OVER (rivals ORDER BY closing / opening DESC, symbol)
        <= ceil(count(*) OVER rivals / 10)
),
results AS (
    SELECT held_at AS period_start, count(*) AS held, avg(coalesce(closing / paid, 1)) AS growth
    FROM holdings h
    LEFT JOIN prices p ON p.symbol = h.symbol AND p.period_start = held_at
    GROUP BY held_at
),
changes AS (
    SELECT period_start, abs(sum(if(held_at = period_start, weight, -weight))) AS change
    FROM periods
    JOIN holdings ON held_at IN (period_start, previous_start)
    GROUP BY period_start, symbol
)
SELECT period_start,
    coalesce(held, 0) AS holding_count,
    coalesce(growth, 1) AS gross_growth,
    coalesce(traded, 0) AS traded_weight,
    product(gross_growth * (1 - 0.001 * traded_weight)) OVER (ORDER BY period_start) AS equity
FROM periods
LEFT JOIN results USING (period_start)
LEFT JOIN (SELECT period_start, sum(change) AS traded FROM changes GROUP BY ALL)
    USING (period_start)
