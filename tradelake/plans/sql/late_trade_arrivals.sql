SELECT trade_id, symbol, event_ts, kafka_ts,
       (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds
FROM silver_trades
WHERE event_ts IS NOT NULL AND epoch_us(kafka_ts) - epoch_us(event_ts) > 120000000
