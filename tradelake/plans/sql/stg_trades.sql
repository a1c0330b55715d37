SELECT trade_id, symbol, side,
       CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') OR isinf(price) THEN price ELSE CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,4)) AS DOUBLE) END AS price,
       CASE WHEN lower(CAST(qty AS VARCHAR)) IN ('nan', '-nan') OR isinf(qty) THEN qty ELSE CAST(TRY_CAST(qty AS DECIMAL(38,8)) AS DOUBLE) END AS qty,
       ord_type, event_ts, kafka_ts, ingested_at, event_date, silver_processed_at
FROM silver_trades
WHERE trade_id IS NOT NULL
