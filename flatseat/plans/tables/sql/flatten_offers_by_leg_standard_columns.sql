-- messages: first_captured
SELECT mid AS envelope_id, header.transactionId, passengerId, seg_idx, seg_seatMaps_idx,
    header.* EXCLUDE (mid, transactionId),
    unnest(codes) AS ptcs,
    segment_columns.* EXCLUDE (mid, seg_idx),
    leg_columns.* EXCLUDE (mid, seg_idx, seg_seatMaps_idx),
    COLUMNS('^osm_'),
    seat_columns.* EXCLUDE (mid, seg_idx, seg_seatMaps_idx),
    service_columns.* EXCLUDE (mid),
    annotation_names, annotation_values
FROM attribute_columns
JOIN header USING (mid)
JOIN segment_columns USING (mid, seg_idx)
JOIN leg_columns USING (mid, seg_idx, seg_seatMaps_idx)
JOIN seat_columns USING (mid, seg_idx, seg_seatMaps_idx)
JOIN service_columns USING (mid)
JOIN annotation_columns USING (mid, pricing_idx)
WHERE rule = 'all' AND passengerId IS NOT NULL
