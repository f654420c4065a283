SELECT topic_partition,
    lag(log_offset) OVER log + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_records,
    lag(logged_at) OVER log AS logged_before,
    logged_at AS logged_after
FROM kline_topic
WINDOW log AS (PARTITION BY topic_partition ORDER BY log_offset)
QUALIFY missing_records > 0
