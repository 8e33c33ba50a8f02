SELECT mid AS message_id, passengerId, seg_idx, seg_seatMaps_idx, COLUMNS('^osm_')
FROM covered
