WITH compared AS (
    SELECT mid, seg_idx, seg_seatMaps_idx,
        unnest(['cabin', 'departureTime', 'destinationAirport', 'flight', 'originAirport'])
            AS field_name,
        unnest([s.cabin, s.departuretime, s.destinationairport, s.flight, s.originairport])
            AS segment_value,
        unnest([l.cabin, l.departuretime, l.destinationairport, l.flight, l.originairport])
            AS leg_value
    FROM segment JOIN leg USING (mid, seg_idx)
),
per_segment AS (
    SELECT mid, seg_idx, count(*)::INT AS legs,
        count(DISTINCT l.aircraftequipmentid) > 1 AS change_of_gauge
    FROM leg
    GROUP BY ALL
)
SELECT mid AS message_id, * EXCLUDE (mid)
FROM compared JOIN per_segment USING (mid, seg_idx)
WHERE segment_value IS DISTINCT FROM leg_value
