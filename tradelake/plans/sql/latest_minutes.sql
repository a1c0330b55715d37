WITH rpm AS (
    SELECT symbol,
           timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute,
           CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END AS notional_volume,
           COUNT(*)::BIGINT AS trade_count,
           SUM(qty) AS total_qty
    FROM silver_trades
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY minute DESC NULLS LAST, symbol ASC NULLS FIRST) AS INTEGER) AS rank,
       symbol, minute, notional_volume, trade_count, total_qty
FROM rpm
ORDER BY rank
LIMIT 10
