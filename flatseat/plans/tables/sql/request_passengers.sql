SELECT mid AS message_id, passenger_idx, ptc_idx, transactionId, passengerId, ptcs,
    header.* EXCLUDE (mid, transactionId)
FROM header JOIN passenger_code USING (mid)
