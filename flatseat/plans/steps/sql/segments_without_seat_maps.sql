SELECT mid AS message_id, seg_idx, s.flight AS seg_flight
FROM segment
WHERE s.seatmaps IS NULL
