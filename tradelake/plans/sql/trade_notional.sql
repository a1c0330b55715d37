SELECT trade_id, symbol, price, qty, price * qty AS notional FROM silver_trades
