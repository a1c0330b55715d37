WITH raw AS (
  SELECT b.ingested_at, b.kafka_ts, UNNEST(b.data) AS t FROM bronze_trades b
), pooled AS (
  SELECT t.trade_id AS trade_id, t.symbol AS symbol, t.price AS price, t.qty AS qty, t.ord_type AS ord_type, t.side AS side,
         TRY_CAST(t."timestamp" AS TIMESTAMPTZ) AS event_ts, kafka_ts::TIMESTAMPTZ AS kafka_ts, ingested_at::TIMESTAMPTZ AS ingested_at
  FROM raw WHERE t.trade_id IS NOT NULL AND t.price IS NOT NULL
  UNION ALL
  SELECT trade_id, symbol, price, qty, ord_type, side, event_ts::TIMESTAMPTZ, kafka_ts::TIMESTAMPTZ, ingested_at::TIMESTAMPTZ FROM silver_trades
), counted AS (
  SELECT * FROM pooled
  QUALIFY row_number() OVER (PARTITION BY trade_id, ingested_at ORDER BY kafka_ts DESC NULLS LAST, symbol DESC NULLS LAST, price DESC NULLS LAST,
    qty DESC NULLS LAST, ord_type DESC NULLS LAST, side DESC NULLS LAST, event_ts DESC NULLS LAST) = 1
), compared AS (
  SELECT *, {'a': symbol, 'b': price, 'c': qty, 'd': ord_type, 'e': side, 'f': event_ts} AS vals,
         row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at) AS n
  FROM counted
), starts AS (
  SELECT c.* FROM compared c LEFT JOIN compared p ON p.trade_id = c.trade_id AND p.n = c.n - 1
  WHERE p.trade_id IS NULL OR p.vals IS DISTINCT FROM c.vals
)
SELECT trade_id, row_number() OVER w AS version, symbol, price, qty, ord_type, side, event_ts,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY trade_id ORDER BY ingested_at)
