SELECT CAST(row_number() OVER (ORDER BY event_ts DESC NULLS LAST, trade_id) AS INTEGER) AS rank,
       trade_id, symbol, side, price, qty, event_ts
FROM silver_trades
ORDER BY rank
LIMIT 5
