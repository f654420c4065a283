-- uses: stored_rows
SELECT table_name, event_time, symbol,
    count(*) AS orphan_rows,
    count(*) OVER (PARTITION BY event_time, symbol) = 2 AS in_other_child
FROM stored_rows ANTI JOIN state_tracks USING (event_time, symbol)
GROUP BY table_name, event_time, symbol
