SELECT mid AS message_id, passenger_idx, ptc_idx, seg_idx, transactionId, passengerId, ptcs,
    header.* EXCLUDE (mid, transactionId),
    segment_columns.* EXCLUDE (mid, seg_idx)
FROM header JOIN passenger_code USING (mid) JOIN segment_columns USING (mid)
