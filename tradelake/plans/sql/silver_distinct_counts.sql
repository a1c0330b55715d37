SELECT COUNT(*)::BIGINT AS total_rows,
       (COUNT(DISTINCT trade_id) + MAX(CASE WHEN trade_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_trade_ids,
       (COUNT(DISTINCT symbol) + MAX(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_symbols
FROM silver_trades
