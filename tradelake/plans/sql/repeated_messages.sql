SELECT decode(value) AS json_str, COUNT(*)::BIGINT AS copies, MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen
FROM trade_messages
GROUP BY value
HAVING COUNT(*) > 1
