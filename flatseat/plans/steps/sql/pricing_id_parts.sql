SELECT mid AS message_id, pricing_idx, left(g.pricingid, 3) AS pricing_number, seat_type
FROM pricing
