SELECT CAST(row_number() OVER (ORDER BY price * qty DESC NULLS LAST, trade_id) AS INTEGER) AS rank,
       trade_id, symbol, side, price, qty, price * qty AS notional, event_ts
FROM silver_trades
ORDER BY rank
LIMIT 10
