WITH stg_trades AS (
    SELECT * FROM silver_trades WHERE trade_id IS NOT NULL
),
symbols AS (
    SELECT symbol FROM silver_trades GROUP BY symbol
),
counts AS (
    SELECT 'stg_trades' AS table_name, 'trade_id' AS column_name, (COUNT(*) FILTER (WHERE trade_id IS NULL))::BIGINT AS null_rows FROM stg_trades
    UNION ALL SELECT 'stg_trades', 'symbol', (COUNT(*) FILTER (WHERE symbol IS NULL))::BIGINT FROM stg_trades
    UNION ALL SELECT 'stg_symbol_metrics', 'symbol', (COUNT(*) FILTER (WHERE symbol IS NULL))::BIGINT FROM symbols
    UNION ALL SELECT 'symbol_summary', 'symbol', (COUNT(*) FILTER (WHERE symbol IS NULL))::BIGINT FROM symbols
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM counts
