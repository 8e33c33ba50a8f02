-- messages: latest_captured
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx, mid AS envelope_id,
    resp_pricing_pricingId, optionalServices_price
FROM offer_row
