WITH stg_trades AS (
    SELECT * FROM silver_trades WHERE trade_id IS NOT NULL
),
symbols AS (
    SELECT symbol FROM silver_trades GROUP BY symbol
)
SELECT COUNT(*)::BIGINT AS row_count, COUNT(*) >= 1 AS passed FROM symbols
