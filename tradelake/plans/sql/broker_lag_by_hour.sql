SELECT symbol,
       timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour,
       COUNT(*)::BIGINT AS trade_count,
       (COUNT(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(event_ts) > 120000000))::BIGINT AS late_count,
       CAST(SUM(epoch_us(kafka_ts) - epoch_us(event_ts)) AS DOUBLE) / COUNT(*) / 1e6 AS mean_lag_seconds,
       MAX(epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS max_lag_seconds
FROM silver_trades
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
