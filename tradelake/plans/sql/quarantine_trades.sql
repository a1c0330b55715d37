WITH narrow AS (
  SELECT trade_id, translate(symbol, wide, ascii) AS symbol, translate(side, wide, ascii) AS side
  FROM silver_trades, (SELECT string_agg(chr((i + 65248)::INT), '' ORDER BY i) AS wide, string_agg(chr(i::INT), '' ORDER BY i) AS ascii
                       FROM range(33, 127) r(i))
), trimmed AS (
  SELECT trade_id, regexp_replace(symbol, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS symbol,
         regexp_replace(side, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS side FROM narrow
), spelled AS (
  SELECT trade_id, translate(symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol,
         translate(side, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS side FROM trimmed
)
SELECT trade_id, symbol, side, list_filter([
  CASE WHEN symbol IS NULL THEN 'symbol_missing' END,
  CASE WHEN symbol NOT IN ('BTC/USD', 'ETH/USD', 'SOL/USD') THEN 'symbol_not_accepted' END,
  CASE WHEN side NOT IN ('buy', 'sell') THEN 'side_not_accepted' END], lambda x: x IS NOT NULL) AS reasons
FROM spelled
