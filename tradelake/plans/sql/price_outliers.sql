WITH rollup AS (
    SELECT symbol,
           timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute,
           SUM(price * qty) AS n,
           SUM(qty) AS q
    FROM silver_trades
    WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND lower(CAST(price * qty AS VARCHAR)) NOT IN ('nan', '-nan')
    GROUP BY 1, 2
),
priced AS (
    SELECT trade_id, symbol, event_ts, price, timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute
    FROM silver_trades
),
reference AS (
    SELECT t.symbol, t.minute, SUM(r.n) / NULLIF(SUM(r.q), 0) AS reference_vwap
    FROM (SELECT DISTINCT symbol, minute FROM priced) AS t
    JOIN rollup AS r
      ON r.symbol = t.symbol AND r.minute >= t.minute - INTERVAL 15 MINUTE AND r.minute < t.minute
    GROUP BY 1, 2
)
SELECT p.trade_id, p.symbol, p.event_ts, p.price, r.reference_vwap,
       p.price / NULLIF(r.reference_vwap, 0) - 1 AS deviation
FROM priced AS p
LEFT JOIN reference AS r ON r.symbol = p.symbol AND r.minute = p.minute
WHERE lower(CAST(p.price AS VARCHAR)) IN ('nan', '-nan') OR abs(p.price / NULLIF(r.reference_vwap, 0) - 1) > 0.05
