WITH stg_trades AS (
    SELECT * FROM silver_trades WHERE trade_id IS NOT NULL
),
symbols AS (
    SELECT symbol FROM silver_trades GROUP BY symbol
)
SELECT 'symbol' AS column_name, symbol AS value, COUNT(*)::BIGINT AS rows
FROM stg_trades WHERE symbol IS NOT NULL AND symbol NOT IN ('BTC/USD', 'ETH/USD', 'SOL/USD') GROUP BY symbol
UNION ALL
SELECT 'side', side, COUNT(*)::BIGINT FROM stg_trades WHERE side IS NOT NULL AND side NOT IN ('buy', 'sell') GROUP BY side
