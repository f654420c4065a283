-- uses: offered_rows, stored_rows
WITH reloads AS (
    SELECT DISTINCT unnest(['state_tracks', 'trade_tracks', 'data_tracks']) AS table_name,
        date_trunc('hour', event_time) AS hour_start,
        true AS is_reloaded
    FROM offered_rows
    WHERE year(event_time) > 1970
),
offered AS (
    SELECT table_name, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (NOT rejected) AS fitting,
        count(*) FILTER (rejected) AS too_long
    FROM offered_rows
    WHERE year(event_time) > 1970
    GROUP BY ALL
),
held AS (
    SELECT table_name, date_trunc('hour', event_time) AS hour_start, count(*) AS held_rows
    FROM stored_rows
    GROUP BY ALL
)
SELECT table_name, hour_start,
    coalesce(is_reloaded, false) AS reloaded,
    coalesce(held_rows, 0) AS rows_before,
    if(is_reloaded, coalesce(fitting, 0), held_rows) AS rows_after,
    coalesce(too_long, 0) AS rejected_rows
FROM reloads
LEFT JOIN offered USING (table_name, hour_start)
FULL JOIN held USING (table_name, hour_start)
