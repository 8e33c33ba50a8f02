-- messages: first_archived
SELECT DISTINCT choice_id, pricing_idx,
    transactionId, p.id AS passengerId, seg_idx, seg_seatMaps_idx,
    c.seat_type, price, paid, paid - price AS difference
FROM header
JOIN passenger USING (mid)
JOIN leg USING (mid)
JOIN pricing USING (mid)
JOIN seat_choices AS c
    ON transaction_id = transactionId AND passenger_id = p.id
    AND segment_no = seg_idx AND leg_no = seg_seatMaps_idx AND c.seat_type = pricing.seat_type
