WITH priced AS (
  SELECT * FROM silver_trades WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND isfinite(price)
), moments AS (
  SELECT symbol, event_ts, last(price ORDER BY trade_id) AS close FROM priced GROUP BY ALL
), asked AS (
  SELECT symbol, side, price, horizon, event_ts + length AS until
  FROM priced, (VALUES ('minute', INTERVAL 1 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR)) h(horizon, length)
  WHERE side IN ('buy', 'sell') AND event_ts + length <= (SELECT max(event_ts) FROM priced)
)
SELECT a.symbol, side, horizon, count(*) AS trade_count, avg(m.close / a.price - 1) AS mean_move
FROM asked a ASOF JOIN moments m ON a.symbol = m.symbol AND a.until >= m.event_ts GROUP BY ALL
