WITH conformed AS (
    SELECT t.trade.trade_id AS trade_id, t.trade.symbol AS symbol, t.trade.price AS price, t.trade.qty AS qty,
           t.trade.ord_type AS ord_type, t.trade.side AS side,
           timezone('UTC', try_strptime(t.trade.timestamp, '%Y-%m-%dT%H:%M:%S.%fZ')) AS event_ts,
           t.kafka_ts, t.ingested_at
    FROM (SELECT kafka_ts, ingested_at, unnest(data) AS trade FROM bronze_trades) AS t
)
SELECT * FROM conformed
