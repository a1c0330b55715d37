WITH t AS (
    SELECT symbol, timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute, price, qty FROM silver_trades
)
SELECT symbol, minute,
       (CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END) / NULLIF(SUM(qty), 0) AS vwap,
       SUM(qty) AS total_qty
FROM t
GROUP BY symbol, minute
