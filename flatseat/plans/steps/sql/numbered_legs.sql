SELECT mid AS message_id, seg_idx, seg_seatMaps_idx, l.flight AS flight
FROM leg
