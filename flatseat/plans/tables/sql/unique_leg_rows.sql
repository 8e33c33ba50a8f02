SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, mid AS message_id, ptcs,
    seg_flight, seg_seatMaps_aircraftEquipmentId
FROM leg_row
JOIN segment_columns USING (mid, seg_idx)
JOIN leg_columns USING (mid, seg_idx, seg_seatMaps_idx)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transactionId, passengerId, seg_idx, seg_seatMaps_idx
    ORDER BY mid, passenger_idx, ptc_idx
)
