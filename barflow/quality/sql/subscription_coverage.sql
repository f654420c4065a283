-- uses: chosen_streams
WITH snapshots AS (
    SELECT fetched_at,
        row_number() OVER (ORDER BY fetched_at) AS number,
        lead(fetched_at) OVER (ORDER BY fetched_at) AS next_at
    FROM (SELECT DISTINCT fetched_at FROM chosen_streams)
),
members AS (
    SELECT *, number - row_number() OVER (PARTITION BY stream_symbol ORDER BY number) AS spell
    FROM (SELECT DISTINCT fetched_at, stream_name[:-10] AS stream_symbol FROM chosen_streams)
    JOIN snapshots USING (fetched_at)
),
spells AS (
    SELECT stream_symbol,
        min(fetched_at) AS subscribed_at,
        arg_max_null(next_at, number) AS dropped_at,
        max(coalesce(next_at, fetched_at)) AS ended_at
    FROM members
    GROUP BY stream_symbol, spell
)
SELECT stream_symbol, subscribed_at, dropped_at,
    (ceil(epoch(ended_at) / 60) - ceil(epoch(subscribed_at) / 60))::BIGINT AS expected_minutes,
    count(DISTINCT kline_start_time) AS seen_minutes,
    count(DISTINCT kline_start_time) FILTER (is_kline_closed) AS closed_minutes
FROM spells
LEFT JOIN (
    SELECT * FROM silver_klines
    WHERE kline_interval = '1m' AND kline_start_time = date_trunc('minute', kline_start_time)
) ON lower(symbol) = stream_symbol
    AND kline_start_time >= subscribed_at AND kline_start_time < ended_at
GROUP BY ALL
