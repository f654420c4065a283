-- uses: winners
SELECT unnest(silver)
FROM winners
WHERE epoch_ms(event_time) + 1000 <= (SELECT max(event_ms) - 60000 FROM messages)
