-- Topic records and socket frames. `message` is null unless the text is one JSON object.
WITH texts AS (
    SELECT 'topic' AS origin, *, try(decode(payload)) AS text FROM kline_topic
    UNION ALL BY NAME
    SELECT 'feed' AS origin, *, frame_text AS text FROM feed_frames
)
SELECT *,
    CASE
        WHEN NOT json_valid(text) THEN NULL
        -- DuckDB lets trailing commas, NaN and Infinity pass; JSON does not.
        WHEN regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN NULL
        WHEN json_type(text) = 'OBJECT' THEN text
    END AS message
FROM texts
