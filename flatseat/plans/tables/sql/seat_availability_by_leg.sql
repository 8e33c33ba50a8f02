SELECT mid AS message_id, seg_idx, seg_seatMaps_idx, seat_type,
    l.flight AS flight, l.aircraftequipmentid AS aircraftEquipmentId,
    cabin_zone, seat_count, seats_available
FROM leg_tally
LEFT JOIN leg USING (mid, seg_idx, seg_seatMaps_idx)
LEFT JOIN seat_types USING (seat_type)
