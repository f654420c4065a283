-- uses: offered_rows, stored_rows
-- Per warehouse table and key, the row that silver implies beside the one that is stored.
WITH incoming AS (
    SELECT * EXCLUDE (ignore_field, event_date, event_hour, rejected)
    FROM offered_rows
    WHERE NOT rejected AND year(event_time) > 1970
)
SELECT table_name, event_time, symbol, expected, held, copies
FROM (SELECT table_name, event_time, symbol, i AS expected FROM incoming i)
FULL JOIN (
    SELECT table_name, event_time, symbol, any_value(s) AS held, count(*) AS copies
    FROM stored_rows s
    GROUP BY table_name, event_time, symbol
) USING (table_name, event_time, symbol)
