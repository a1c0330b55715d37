WITH rpm AS (
    SELECT symbol,
           timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute,
           CASE WHEN bool_or(lower(CAST(price * qty AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE SUM(price * qty) END AS notional_volume,
           COUNT(*)::BIGINT AS trade_count,
           SUM(qty) AS total_qty
    FROM silver_trades
    GROUP BY 1, 2
),
stg AS (
    SELECT symbol, minute AS revenue_minute,
           CASE WHEN lower(CAST(notional_volume AS VARCHAR)) IN ('nan', '-nan') OR isinf(notional_volume) THEN notional_volume ELSE CAST(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2)) AS DOUBLE) END AS notional_volume,
           trade_count,
           CASE WHEN lower(CAST(total_qty AS VARCHAR)) IN ('nan', '-nan') OR isinf(total_qty) THEN total_qty ELSE CAST(TRY_CAST(CAST(total_qty AS VARCHAR) AS DECIMAL(38,8)) AS DOUBLE) END AS total_qty
    FROM rpm
),
hourly AS (
    SELECT symbol,
           timezone('UTC', date_trunc('hour', timezone('UTC', revenue_minute))) AS hour,
           CASE WHEN bool_or(lower(CAST(notional_volume AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE ELSE CAST(round(SUM(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2))), 2) AS DOUBLE) END AS hourly_notional_volume,
           SUM(trade_count)::BIGINT AS hourly_trade_count,
           CASE WHEN bool_or(lower(CAST(notional_volume AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE WHEN COUNT(notional_volume) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2)) * 100 AS HUGEINT))) * ((2 * abs(SUM(CAST(TRY_CAST(CAST(round(notional_volume, 8) AS VARCHAR) AS DECIMAL(38,2)) * 100 AS HUGEINT))) + COUNT(notional_volume)) // (2 * COUNT(notional_volume))) AS DOUBLE) / 100 END AS avg_per_minute_volume
    FROM stg
    GROUP BY 1, 2
)
SELECT * FROM hourly
