SELECT received_at, connection_id, frame FROM feed_frames WHERE json_valid(frame) AND json_type(frame) = 'OBJECT' AND json_type(frame, '$.channel') = 'VARCHAR' AND json_extract_string(frame, '$.channel') = 'trade' AND json_type(frame, '$.type') = 'VARCHAR' AND json_extract_string(frame, '$.type') IN ('update', 'snapshot')
