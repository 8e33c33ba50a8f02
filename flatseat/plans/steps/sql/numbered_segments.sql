SELECT mid AS message_id, seg_idx, s.flight AS flight
FROM segment
