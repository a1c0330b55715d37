WITH trades AS (
  SELECT b.ingested_at, b.kafka_ts, UNNEST(b.data) AS t FROM bronze_trades b
), arrivals AS (
  SELECT t.trade_id AS trade_id, t.symbol AS symbol, t.price AS price, t.qty AS qty, TRY_CAST(t."timestamp" AS TIMESTAMPTZ) AS event_ts
  FROM trades WHERE t.trade_id IS NOT NULL AND t.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY ingested_at DESC, kafka_ts DESC, t.symbol DESC NULLS LAST, t.price DESC,
    t.qty DESC NULLS LAST, t.ord_type DESC NULLS LAST, t.side DESC NULLS LAST, event_ts DESC NULLS LAST) = 1
), before AS (
  SELECT trade_id, symbol, date_trunc('minute', event_ts::TIMESTAMPTZ) AS minute, price, qty FROM silver_trades
), after AS (
  SELECT * FROM before WHERE trade_id NOT IN (SELECT trade_id FROM arrivals)
  UNION ALL SELECT trade_id, symbol, date_trunc('minute', event_ts), price, qty FROM arrivals
), affected AS (
  SELECT symbol, minute FROM before WHERE trade_id IN (SELECT trade_id FROM arrivals)
  UNION SELECT symbol, minute FROM after WHERE trade_id IN (SELECT trade_id FROM arrivals)
), old AS (SELECT symbol, minute, sum(price * qty) AS notional, count(*) AS n FROM before GROUP BY ALL),
new AS (SELECT symbol, minute, sum(price * qty) AS notional, count(*) AS n, sum(qty) AS qty FROM after GROUP BY ALL)
SELECT a.symbol, a.minute, o.notional AS old_notional_volume, o.n AS old_trade_count, w.notional AS notional_volume,
       coalesce(w.n, 0) AS trade_count, w.qty AS total_qty
FROM affected a
LEFT JOIN old o ON a.symbol IS NOT DISTINCT FROM o.symbol AND a.minute IS NOT DISTINCT FROM o.minute
LEFT JOIN new w ON a.symbol IS NOT DISTINCT FROM w.symbol AND a.minute IS NOT DISTINCT FROM w.minute
