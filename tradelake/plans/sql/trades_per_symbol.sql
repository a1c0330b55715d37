SELECT symbol, COUNT(*)::BIGINT AS count FROM silver_trades GROUP BY symbol ORDER BY symbol ASC NULLS FIRST
