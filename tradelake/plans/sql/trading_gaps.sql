WITH active AS (
    SELECT DISTINCT symbol, timezone('UTC', date_trunc('minute', timezone('UTC', event_ts))) AS minute
    FROM silver_trades
    WHERE symbol IS NOT NULL AND event_ts IS NOT NULL
),
pairs AS (
    SELECT symbol, minute, lead(minute) OVER (PARTITION BY symbol ORDER BY minute) AS next_minute
    FROM active
)
SELECT symbol,
       minute AS last_active_minute,
       next_minute AS next_active_minute,
       ((epoch_us(next_minute) - epoch_us(minute)) // 60000000 - 1)::BIGINT AS missing_minutes
FROM pairs
WHERE next_minute IS NOT NULL AND (epoch_us(next_minute) - epoch_us(minute)) // 60000000 - 1 >= 15
