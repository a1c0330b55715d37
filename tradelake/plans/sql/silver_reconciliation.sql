WITH trades AS (
  SELECT b.ingested_at, b.kafka_ts, UNNEST(b.data) AS t FROM bronze_trades b
), raw AS (
  SELECT t.trade_id AS trade_id, t.symbol AS symbol, t.price AS price, t.qty AS qty, t.ord_type AS ord_type, t.side AS side,
         TRY_CAST(t."timestamp" AS TIMESTAMPTZ) AS event_ts, ingested_at
  FROM trades WHERE t.trade_id IS NOT NULL AND t.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY ingested_at DESC, kafka_ts DESC, t.symbol DESC NULLS LAST, t.price DESC,
    t.qty DESC NULLS LAST, t.ord_type DESC NULLS LAST, t.side DESC NULLS LAST, event_ts DESC NULLS LAST) = 1
), compared AS (
  SELECT coalesce(r.trade_id, s.trade_id) AS trade_id,
    CASE WHEN s.trade_id IS NULL THEN 'missing' WHEN r.trade_id IS NULL THEN 'unsourced' ELSE 'different' END AS status,
    list_filter([
      CASE WHEN r.symbol IS DISTINCT FROM s.symbol THEN 'symbol' END, CASE WHEN r.price IS DISTINCT FROM s.price THEN 'price' END,
      CASE WHEN r.qty IS DISTINCT FROM s.qty THEN 'qty' END, CASE WHEN r.ord_type IS DISTINCT FROM s.ord_type THEN 'ord_type' END,
      CASE WHEN r.side IS DISTINCT FROM s.side THEN 'side' END,
      CASE WHEN r.event_ts IS DISTINCT FROM s.event_ts::TIMESTAMPTZ THEN 'event_ts' END], lambda x: x IS NOT NULL) AS found,
    r.ingested_at AS raw_ingested_at, s.ingested_at AS cleaned_ingested_at
  FROM raw r FULL JOIN silver_trades s ON r.trade_id = s.trade_id
)
SELECT trade_id, status, CASE WHEN status = 'different' THEN found END AS differences, raw_ingested_at, cleaned_ingested_at
FROM compared WHERE status <> 'different' OR len(found) > 0
