SELECT 'revenue_per_minute' AS table_name, COUNT(*)::BIGINT AS row_count
FROM (SELECT DISTINCT symbol, date_trunc('minute', timezone('UTC', event_ts)) FROM silver_trades)
UNION ALL
SELECT 'symbol_metrics', COUNT(*)::BIGINT FROM (SELECT DISTINCT symbol FROM silver_trades)
UNION ALL
SELECT 'top_trades', LEAST(100, COUNT(*))::BIGINT FROM silver_trades
