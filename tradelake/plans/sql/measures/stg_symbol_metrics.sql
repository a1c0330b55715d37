WITH m AS (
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
SELECT symbol, trade_count, CASE WHEN lower(CAST(notional_volume AS VARCHAR)) IN ('nan', '-nan') OR isinf(notional_volume) THEN notional_volume ELSE CAST(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) END AS notional_volume, CASE WHEN lower(CAST(total_qty AS VARCHAR)) IN ('nan', '-nan') OR isinf(total_qty) THEN total_qty ELSE CAST(TRY_CAST(CAST(total_qty AS VARCHAR) AS DECIMAL(38,8)) AS DOUBLE) END AS total_qty,
       CASE WHEN lower(CAST(vwap AS VARCHAR)) IN ('nan', '-nan') OR isinf(vwap) THEN vwap ELSE CAST(TRY_CAST(CAST(vwap AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) END AS vwap, buy_count, sell_count, CASE WHEN lower(CAST(buy_sell_ratio AS VARCHAR)) IN ('nan', '-nan') OR isinf(buy_sell_ratio) THEN buy_sell_ratio ELSE CAST(TRY_CAST(CAST(buy_sell_ratio AS VARCHAR) AS DECIMAL(38,4)) AS DOUBLE) END AS buy_sell_ratio
FROM m
