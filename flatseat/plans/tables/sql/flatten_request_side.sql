-- messages: first_captured
SELECT covered.transactionId, passengerId, seg_idx, seg_seatMaps_idx,
    header.* EXCLUDE (mid, transactionId),
    unnest(codes) AS ptcs,
    segment_columns.* EXCLUDE (mid, seg_idx),
    COLUMNS('^osm_')
FROM covered JOIN header USING (mid) JOIN segment_columns USING (mid, seg_idx)
