WITH priced AS (
  SELECT * FROM silver_trades WHERE event_ts IS NOT NULL AND price > 0 AND isfinite(price)
), placed AS (
  SELECT *, period, date_trunc(period, event_ts) AS start FROM priced, (VALUES ('minute'), ('hour'), ('day')) p(period)
)
SELECT symbol, period, start, first(price ORDER BY event_ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_ts, trade_id) AS close, sum(qty) AS volume, count(*) AS trade_count
FROM placed GROUP BY symbol, period, start
