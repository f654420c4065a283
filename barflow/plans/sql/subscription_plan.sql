-- uses: chosen_streams
SELECT *, json_object('method', 'SUBSCRIBE', 'params', params, 'id', batch_id)::VARCHAR AS request
FROM (
    SELECT fetched_at, (place - 1) // 50 + 1 AS batch_id, list(stream_name ORDER BY place) AS params
    FROM chosen_streams
    GROUP BY ALL
)
