-- uses: compared_rows
SELECT table_name,
    date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (expected IS DISTINCT FROM held) + coalesce(sum(copies - 1), 0)::BIGINT
        AS defects,
    count(expected) AS rows_after
FROM compared_rows
WHERE year(event_time) > 1970
    AND date_trunc('hour', event_time) IN (SELECT date_trunc('hour', event_time) FROM offered_rows)
GROUP BY table_name, hour_start
HAVING defects > 0
