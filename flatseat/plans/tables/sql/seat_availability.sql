SELECT mid AS message_id, transactionId, passengerId, seg_idx, seg_seatMaps_idx,
    message_seat_columns.* EXCLUDE (mid)
FROM slot JOIN message_seat_columns USING (mid)
