-- uses: winners
SELECT unnest(silver), message_count FROM winners
