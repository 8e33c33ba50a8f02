SELECT mid AS message_id, seg_idx, seg_seatMaps_idx, row_idx, seat_idx, feature_idx,
    CASE WHEN description = 'SEAT_AVAILABLE' THEN 1 ELSE 0 END AS is_available
FROM feature
