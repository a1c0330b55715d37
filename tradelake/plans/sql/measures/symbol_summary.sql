WITH rpm AS (
    SELECT symbol,
           timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute,
           CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END AS notional_volume,
           COUNT(*)::BIGINT AS trade_count,
           SUM(qty) AS total_qty
    FROM silver_trades
    GROUP BY 1, 2
),
stg AS (
    SELECT symbol, minute AS revenue_minute,
           CASE WHEN lower(CAST(notional_volume AS VARCHAR)) IN ('nan', '-nan') OR isinf(notional_volume) THEN notional_volume ELSE CAST(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) END AS notional_volume,
           trade_count,
           CASE WHEN lower(CAST(total_qty AS VARCHAR)) IN ('nan', '-nan') OR isinf(total_qty) THEN total_qty ELSE CAST(TRY_CAST(CAST(total_qty AS VARCHAR) AS DECIMAL(38,8)) AS DOUBLE) END AS total_qty
    FROM rpm
),
span AS (
SELECT symbol, CASE WHEN bool_or(lower(CAST(notional_volume AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE CAST(round(SUM(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2))), 2) AS DOUBLE) END AS total_revenue, MIN(revenue_minute) AS first_minute, MAX(revenue_minute) AS last_minute
FROM stg
GROUP BY symbol
),
m AS (
SELECT symbol,
           COUNT(*)::BIGINT AS trade_count,
           CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END AS notional_volume,
           SUM(qty) AS total_qty,
           (CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END) / NULLIF(SUM(qty), 0) AS vwap,
           (COUNT(*) FILTER (WHERE side = 'buy'))::BIGINT AS buy_count,
           (COUNT(*) FILTER (WHERE side = 'sell'))::BIGINT AS sell_count,
           CAST(COUNT(*) FILTER (WHERE side = 'buy') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE side = 'sell'), 0) AS buy_sell_ratio
    FROM silver_trades
    GROUP BY symbol
)
SELECT m.symbol, m.trade_count, CASE WHEN lower(CAST(m.vwap AS VARCHAR)) IN ('nan', '-nan') OR isinf(m.vwap) THEN m.vwap ELSE CAST(TRY_CAST(CAST(m.vwap AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) END AS vwap, m.buy_count, m.sell_count, CASE WHEN lower(CAST(m.buy_sell_ratio AS VARCHAR)) IN ('nan', '-nan') OR isinf(m.buy_sell_ratio) THEN m.buy_sell_ratio ELSE CAST(TRY_CAST(CAST(m.buy_sell_ratio AS VARCHAR) AS DECIMAL(38,4)) AS DOUBLE) END AS buy_sell_ratio,
       span.total_revenue, span.first_minute, span.last_minute
FROM m LEFT JOIN span ON m.symbol = span.symbol
