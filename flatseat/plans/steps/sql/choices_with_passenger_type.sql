SELECT seat_choices.*, ptcs, seg_flight
FROM seat_choices
LEFT JOIN (
    FROM leg_row JOIN segment_columns USING (mid, seg_idx)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transactionId, passengerId, seg_idx, seg_seatMaps_idx
        ORDER BY mid, passenger_idx, ptc_idx
    )
) ON transaction_id = transactionId AND passenger_id = passengerId
    AND segment_no = seg_idx AND leg_no = seg_seatMaps_idx
