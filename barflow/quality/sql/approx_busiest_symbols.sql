-- uses: messages
SELECT symbol, count(*) AS estimated_messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM messages
GROUP BY symbol
QUALIFY estimated_messages * 100 >= total_messages
