SELECT decode(value) AS json_str, timestamp AS kafka_ts FROM trade_messages
