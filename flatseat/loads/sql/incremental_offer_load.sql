-- messages: earliest_captured
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx, mid AS envelope_id,
    resp_pricing_pricingId, optionalServices_price,
    CASE WHEN seen_at < DATE '2025-03-29' THEN 1 ELSE 2 END AS load_no
FROM offer_row JOIN msg USING (mid)
