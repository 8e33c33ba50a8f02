-- messages: identified
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx, mid AS envelope_id,
    resp_pricing_pricingId, optionalServices_price,
    coalesce(marks, 0)::INT AS seat_count, coalesce(free, 0)::INT AS seats_available
FROM offer_row
LEFT JOIN (
    SELECT mid, seat_type AS resp_pricing_pricingId, count(*) AS marks, sum(is_available) AS free
    FROM typed_mark
    GROUP BY ALL
) USING (mid, resp_pricing_pricingId)
