-- messages: first_archived
SELECT choice_id, seat_no, mid IS NOT NULL AS matched, mid AS message_id, l.flight AS flight,
    l.departuretime AS departureTime, l.aircraftequipmentid AS aircraftEquipmentId
FROM seat_choices
LEFT JOIN (
    SELECT DISTINCT mid, l, transactionId AS transaction_id, p.id AS passenger_id,
        seg_idx AS segment_no, seg_seatMaps_idx AS leg_no
    FROM header JOIN passenger USING (mid) JOIN leg USING (mid)
) USING (transaction_id, passenger_id, segment_no, leg_no)
