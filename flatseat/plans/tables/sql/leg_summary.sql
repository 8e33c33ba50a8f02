SELECT mid AS message_id, header.transactionId, passengerId, seg_idx, seg_seatMaps_idx,
    header.* EXCLUDE (mid, transactionId),
    unnest(codes) AS ptcs,
    segment_columns.* EXCLUDE (mid, seg_idx),
    COLUMNS('^osm_'),
    message_seat_columns.* EXCLUDE (mid)
FROM offered_slot
JOIN header USING (mid)
JOIN segment_columns USING (mid, seg_idx)
JOIN message_seat_columns USING (mid)
