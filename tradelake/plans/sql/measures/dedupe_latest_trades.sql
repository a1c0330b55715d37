WITH stamped AS (
WITH malformed_dropped AS (
WITH conformed AS (
    SELECT t.trade.trade_id AS trade_id, t.trade.symbol AS symbol, t.trade.price AS price, t.trade.qty AS qty,
           t.trade.ord_type AS ord_type, t.trade.side AS side,
           timezone('UTC', try_strptime(t.trade.timestamp, '%Y-%m-%dT%H:%M:%S.%fZ')) AS event_ts,
           t.kafka_ts, t.ingested_at
    FROM (SELECT kafka_ts, ingested_at, unnest(data) AS trade FROM bronze_trades) AS t
)
SELECT * FROM conformed WHERE trade_id IS NOT NULL AND price IS NOT NULL
)
SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM malformed_dropped
)
SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY trade_id
        ORDER BY ingested_at DESC NULLS LAST, kafka_ts DESC NULLS LAST, symbol DESC NULLS LAST, price DESC NULLS LAST,
                 qty DESC NULLS LAST, ord_type DESC NULLS LAST, side DESC NULLS LAST, event_ts DESC NULLS LAST) AS n
    FROM stamped
)
WHERE n = 1
