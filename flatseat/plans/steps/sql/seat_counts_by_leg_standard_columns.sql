SELECT mid AS message_id, seg_idx, seg_seatMaps_idx, COLUMNS('_(count|available)$')::BIGINT
FROM seat_columns
WHERE seg_idx IS NOT NULL
