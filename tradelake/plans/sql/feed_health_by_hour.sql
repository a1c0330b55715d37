WITH f AS (
    SELECT connection_id,
           timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour,
           json_valid(frame) AS valid,
           CASE WHEN json_valid(frame) THEN
                json_type(frame) = 'OBJECT' AND json_type(frame, '$.channel') = 'VARCHAR'
                AND json_extract_string(frame, '$.channel') = 'trade' AND json_type(frame, '$.type') = 'VARCHAR'
                AND json_extract_string(frame, '$.type') IN ('update', 'snapshot')
           ELSE false END AS trade,
           CASE WHEN json_valid(frame) THEN
                json_type(frame) = 'OBJECT' AND json_type(frame, '$.channel') = 'VARCHAR'
                AND json_extract_string(frame, '$.channel') = 'heartbeat'
           ELSE false END AS heartbeat
    FROM feed_frames
)
SELECT connection_id, hour,
       COUNT(*)::BIGINT AS frames,
       (COUNT(*) FILTER (WHERE NOT valid))::BIGINT AS invalid_json,
       (COUNT(*) FILTER (WHERE coalesce(trade, false)))::BIGINT AS trade_envelopes,
       (COUNT(*) FILTER (WHERE coalesce(heartbeat, false)))::BIGINT AS heartbeats,
       (COUNT(*) FILTER (WHERE valid AND NOT coalesce(trade, false) AND NOT coalesce(heartbeat, false)))::BIGINT AS other
FROM f
GROUP BY 1, 2
