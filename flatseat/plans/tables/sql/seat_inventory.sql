SELECT mid AS message_id, seg_idx, seg_seatMaps_idx, row_idx, seat_idx, feature_idx, transactionId,
    seat_row_id, seat_row_features, t.seatid AS seatId, seat_type, is_available
FROM typed_mark JOIN header USING (mid)
