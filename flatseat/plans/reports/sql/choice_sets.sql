-- messages: first_archived
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, seat_type, price,
    seat_count, seats_available,
    (count(*) OVER (PARTITION BY transactionId, passengerId, seg_idx, seg_seatMaps_idx))::INT
        AS options,
    chosen
FROM choice_option
