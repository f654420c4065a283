-- uses: chosen_streams
WITH members AS (SELECT DISTINCT fetched_at, stream_name FROM chosen_streams),
steps AS (
    SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at
    FROM (SELECT DISTINCT fetched_at FROM members)
)
SELECT s.fetched_at, stream_name,
    if(any_value(m.fetched_at) = s.fetched_at, 'subscribe', 'unsubscribe') AS change_kind,
    previous_fetched_at
FROM steps s
JOIN members m ON m.fetched_at IN (s.fetched_at, s.previous_fetched_at)
GROUP BY s.fetched_at, stream_name, previous_fetched_at
HAVING count(*) = 1
