SELECT mid AS message_id, seg_idx, pricing_idx, transactionId, s.flight AS seg_flight,
    seat_type AS offer_code, terms.commercialname AS commercialName, price
FROM segment
ANTI JOIN leg USING (mid, seg_idx)
JOIN header USING (mid)
JOIN pricing USING (mid)
ANTI JOIN seat_types USING (seat_type)
WHERE seat_type IS NOT NULL
