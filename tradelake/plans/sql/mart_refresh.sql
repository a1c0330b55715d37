WITH stg_trades AS (
    SELECT * FROM silver_trades WHERE trade_id IS NOT NULL
),
symbols AS (
    SELECT symbol FROM silver_trades GROUP BY symbol
),
f AS (
    SELECT 'stg_trades' AS table_name, 'trade_id' AS column_name, 'unique' AS rule,
           (SELECT COUNT(*) FROM (SELECT trade_id FROM stg_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING COUNT(*) > 1))::BIGINT AS failures
    UNION ALL SELECT 'stg_symbol_metrics', 'symbol', 'unique',
           (SELECT COUNT(*) FROM (SELECT symbol FROM symbols WHERE symbol IS NOT NULL GROUP BY symbol HAVING COUNT(*) > 1))::BIGINT
    UNION ALL SELECT 'symbol_summary', 'symbol', 'unique',
           (SELECT COUNT(*) FROM (SELECT symbol FROM symbols WHERE symbol IS NOT NULL GROUP BY symbol HAVING COUNT(*) > 1))::BIGINT
    UNION ALL SELECT 'stg_trades', 'trade_id', 'not_null', (SELECT COUNT(*) FILTER (WHERE trade_id IS NULL) FROM stg_trades)::BIGINT
    UNION ALL SELECT 'stg_trades', 'symbol', 'not_null', (SELECT COUNT(*) FILTER (WHERE symbol IS NULL) FROM stg_trades)::BIGINT
    UNION ALL SELECT 'stg_symbol_metrics', 'symbol', 'not_null', (SELECT COUNT(*) FILTER (WHERE symbol IS NULL) FROM symbols)::BIGINT
    UNION ALL SELECT 'symbol_summary', 'symbol', 'not_null', (SELECT COUNT(*) FILTER (WHERE symbol IS NULL) FROM symbols)::BIGINT
    UNION ALL SELECT 'stg_trades', 'symbol', 'accepted_values',
           (SELECT COUNT(DISTINCT symbol) FROM stg_trades WHERE symbol NOT IN ('BTC/USD', 'ETH/USD', 'SOL/USD'))::BIGINT
    UNION ALL SELECT 'stg_trades', 'side', 'accepted_values',
           (SELECT COUNT(DISTINCT side) FROM stg_trades WHERE side NOT IN ('buy', 'sell'))::BIGINT
    UNION ALL SELECT 'symbol_summary', '*', 'min_rows', (SELECT CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM symbols)::BIGINT
)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM f
