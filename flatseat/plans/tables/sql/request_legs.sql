-- messages: captured
SELECT mid AS envelope_id, passenger_idx, ptc_idx,
    transactionId, passengerId, seg_idx, seg_seatMaps_idx, ptcs,
    header.* EXCLUDE (mid, transactionId),
    segment_columns.* EXCLUDE (mid, seg_idx),
    leg_columns.* EXCLUDE (mid, seg_idx, seg_seatMaps_idx)
FROM header
JOIN passenger_code USING (mid)
JOIN segment_columns USING (mid)
JOIN leg_columns USING (mid, seg_idx)
