WITH stg_trades AS (
    SELECT * FROM silver_trades WHERE trade_id IS NOT NULL
),
symbols AS (
    SELECT symbol FROM silver_trades GROUP BY symbol
)
SELECT 'stg_trades' AS table_name, 'trade_id' AS column_name, CAST(trade_id AS VARCHAR) AS value, COUNT(*)::BIGINT AS occurrences
FROM stg_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_symbol_metrics', 'symbol', symbol, COUNT(*)::BIGINT FROM symbols WHERE symbol IS NOT NULL GROUP BY symbol HAVING COUNT(*) > 1
UNION ALL
SELECT 'symbol_summary', 'symbol', symbol, COUNT(*)::BIGINT FROM symbols WHERE symbol IS NOT NULL GROUP BY symbol HAVING COUNT(*) > 1
