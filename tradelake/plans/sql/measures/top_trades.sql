SELECT trade_id, symbol, side, price, qty, price * qty AS notional, event_ts
FROM silver_trades
ORDER BY notional DESC NULLS LAST, trade_id
LIMIT 100
