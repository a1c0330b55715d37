SELECT kafka_ts, ingested_at, unnest(data) AS trade FROM bronze_trades
