SELECT json_str, kafka_ts, ingested_at, channel, type
FROM bronze_trades
WHERE NOT coalesce(list_bool_or(list_transform(data, lambda t: t.trade_id IS NOT NULL AND t.price IS NOT NULL)), false)
