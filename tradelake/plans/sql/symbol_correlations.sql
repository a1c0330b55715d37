WITH hours AS (
  SELECT symbol, date_trunc('hour', event_ts) AS hour, last(price ORDER BY event_ts, trade_id) AS close
  FROM silver_trades WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY ALL
), moves AS (
  SELECT h.symbol, h.hour, h.close / p.close - 1 AS move FROM hours h JOIN hours p ON h.symbol = p.symbol AND h.hour = p.hour + INTERVAL 1 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 10
