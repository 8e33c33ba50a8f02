SELECT mid AS message_id, seg_idx, COLUMNS('^seg_seatMaps_(.*)') AS '\1'
FROM leg_columns
