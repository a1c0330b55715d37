WITH valid AS (
  SELECT event_date, price, qty, split_part(symbol, '/', 1) AS base, split_part(symbol, '/', 2) AS quote
  FROM silver_trades
  WHERE event_date IS NOT NULL AND price > 0 AND isfinite(price) AND qty > 0 AND isfinite(qty)
    AND len(symbol) - len(replace(symbol, '/', '')) = 1 AND symbol NOT LIKE '/%' AND symbol NOT LIKE '%/'
), bitcoin AS (
  SELECT quote, event_date, sum(price * qty) / sum(qty) AS price FROM valid WHERE base = 'BTC' AND quote <> 'BTC' GROUP BY ALL
  UNION ALL
  SELECT DISTINCT 'BTC', event_date, 1.0 FROM silver_trades WHERE event_date IS NOT NULL
), rates AS (
  SELECT q.quote, q.event_date, u.price / q.price AS rate FROM bitcoin q JOIN bitcoin u ON u.quote = 'USD' AND u.event_date = q.event_date
  WHERE q.quote <> 'USD'
), converted AS (
  SELECT v.*, CASE WHEN v.quote = 'USD' THEN 1.0 ELSE r.rate END AS rate
  FROM valid v ASOF LEFT JOIN rates r ON v.quote = r.quote AND v.event_date >= r.event_date
)
SELECT base, event_date, sum(price * qty * rate) AS usd_revenue, count(*) AS trade_count, count(*) FILTER (rate IS NULL) AS unconverted_count
FROM converted GROUP BY ALL
