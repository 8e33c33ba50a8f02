WITH offered_segment AS (
    SELECT mid, pricing_idx, seat_type,
        (generate_subscripts(terms.segments, 1) - 1)::INT AS seg_idx,
        unnest(terms.segments).legs AS legs
    FROM pricing
),
offered_leg AS (
    SELECT *, (generate_subscripts(legs, 1) - 1)::INT AS seg_seatMaps_idx, unnest(legs) AS o
    FROM offered_segment
)
SELECT mid AS message_id, pricing_idx, seg_idx, seg_seatMaps_idx AS leg_idx,
    transactionId, seat_type,
    o.distance AS distance, o.duration AS duration, o.aircraft AS aircraft,
    o.aircraftfamily AS aircraftFamily, l.aircraftequipmentid AS aircraftEquipmentId
FROM offered_leg JOIN header USING (mid) LEFT JOIN leg USING (mid, seg_idx, seg_seatMaps_idx)
