SELECT 'bronze' AS table_name, COUNT(*)::BIGINT AS row_count FROM bronze_trades
UNION ALL
SELECT 'silver' AS table_name, COUNT(*)::BIGINT AS row_count FROM silver_trades
