SELECT mid AS message_id, t.seatid AS seatId, [f.description FOR f IN t.features] AS features,
    [x.pricingid FOR x IN t.pricingreferences] AS pricing_ids
FROM seat
