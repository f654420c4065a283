-- uses: offered_rows, stored_rows
WITH fitting AS (SELECT * FROM offered_rows WHERE NOT rejected),
added AS (SELECT * FROM fitting ANTI JOIN stored_rows USING (table_name, event_time, symbol)),
met AS (SELECT * FROM fitting SEMI JOIN stored_rows USING (table_name, event_time, symbol))
SELECT name AS table_name,
    (SELECT count(*) FROM fitting WHERE table_name = name) AS offered_rows,
    (SELECT count(*) FROM added WHERE table_name = name) AS added_rows,
    (SELECT count(*) FROM met WHERE table_name = name) AS already_stored,
    (SELECT count(*) FROM offered_rows WHERE table_name = name AND rejected) AS rejected_rows,
    'loaded' AS status,
    (SELECT count(*) FROM stored_rows WHERE table_name = name)
        + (SELECT count(*) FROM added WHERE table_name = name) AS stored_rows
FROM (VALUES ('state_tracks'), ('trade_tracks'), ('data_tracks')) AS tables (name)
