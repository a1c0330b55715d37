SELECT symbol, event_date,
           COUNT(*)::BIGINT AS trade_count,
           CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END AS notional_volume,
           SUM(qty) AS total_qty,
           (CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END) / NULLIF(SUM(qty), 0) AS vwap,
           (COUNT(*) FILTER (WHERE side = 'buy'))::BIGINT AS buy_count,
           (COUNT(*) FILTER (WHERE side = 'sell'))::BIGINT AS sell_count,
           CAST(COUNT(*) FILTER (WHERE side = 'buy') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE side = 'sell'), 0) AS buy_sell_ratio
    FROM silver_trades
    GROUP BY symbol, event_date
