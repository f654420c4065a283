-- uses: stored_rows
WITH totals AS (
    SELECT table_name,
        count(*) AS row_count,
        count(*) FILTER (
            event_time IS NULL OR symbol IS NULL
            OR (table_name = 'state_tracks' AND is_kline_closed IS NULL)
        ) AS not_null,
        count(*) FILTER (length(symbol) > 20) AS symbol_length,
        count(*) - count(DISTINCT (event_time, symbol)) AS primary_key,
        if(table_name = 'state_tracks', NULL, count(*) - count(has_parent)) AS foreign_key
    FROM stored_rows
    LEFT JOIN (SELECT DISTINCT event_time, symbol, true AS has_parent FROM state_tracks)
        USING (event_time, symbol)
    GROUP BY table_name
)
SELECT table_name, rule_name, row_count, breaking_rows
FROM (
    UNPIVOT totals ON not_null, symbol_length, primary_key, foreign_key
    INTO NAME rule_name VALUE breaking_rows
)
