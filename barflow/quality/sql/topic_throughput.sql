WITH records AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, logged_at) AS span_start,
        count(*) OVER (PARTITION BY span_start, topic_partition) AS in_partition,
        count(*) OVER (PARTITION BY date_trunc('second', logged_at)) AS in_second
    FROM kline_topic
)
SELECT span_start,
    count(*) AS record_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT topic_partition) AS partition_count,
    first(topic_partition ORDER BY in_partition DESC, topic_partition) AS busiest_partition,
    max(in_second) AS peak_per_second,
    count(*) > 100000 AS over_limit
FROM records
GROUP BY span_start
