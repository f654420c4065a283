-- uses: compared_rows
WITH silver_hours AS (
    SELECT DISTINCT unnest(['state_tracks', 'trade_tracks', 'data_tracks']) AS table_name,
        date_trunc('hour', event_time) AS hour_start
    FROM offered_rows
    WHERE year(event_time) > 1970
)
SELECT h.table_name, hour_start,
    count(expected) AS expected_keys,
    count(expected) FILTER (held IS NULL) AS missing_keys,
    count(held) FILTER (expected IS NULL) AS extra_keys,
    count(expected) FILTER (held IS NOT NULL AND expected IS DISTINCT FROM held) AS different_keys,
    coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
    missing_keys + extra_keys + different_keys + surplus_rows = 0 AS in_sync
FROM silver_hours h
LEFT JOIN compared_rows c
    ON c.table_name = h.table_name AND date_trunc('hour', c.event_time) = hour_start
GROUP BY h.table_name, hour_start
