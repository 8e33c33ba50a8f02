SELECT mid AS message_id, transactionId, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx,
    first_code AS ptcs, service_columns.* EXCLUDE (mid, pricing_idx)
FROM offered_slot JOIN service_columns USING (mid)
