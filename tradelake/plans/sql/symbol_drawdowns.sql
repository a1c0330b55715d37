WITH priced AS (
  SELECT symbol, price, event_ts, row_number() OVER (PARTITION BY symbol ORDER BY event_ts, trade_id) AS n
  FROM silver_trades WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND isfinite(price)
), falls AS (
  SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY n) AS high FROM priced
), deepest AS (
  SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - price / high DESC, n) = 1
)
SELECT d.symbol, 1 - d.price / d.high AS drawdown,
  CASE WHEN d.price < d.high THEN (SELECT min(event_ts) FROM priced p WHERE p.symbol = d.symbol AND p.price = d.high AND p.n < d.n) END AS peak_ts,
  CASE WHEN d.price < d.high THEN d.high END AS peak_price,
  CASE WHEN d.price < d.high THEN d.event_ts END AS trough_ts,
  CASE WHEN d.price < d.high THEN d.price END AS trough_price,
  CASE WHEN d.price < d.high THEN (SELECT min(event_ts) FROM priced p WHERE p.symbol = d.symbol AND p.price >= d.high AND p.n > d.n) END AS recovered_ts
FROM deepest d
