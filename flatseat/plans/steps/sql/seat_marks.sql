SELECT mid AS message_id, seg_idx, seg_seatMaps_idx, row_idx, seat_idx, feature_idx, description
FROM mark
