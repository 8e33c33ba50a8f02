SELECT mid AS message_id, passengerId, seg_idx, seg_seatMaps_idx, COLUMNS('^osm_(.*)') AS '\1'
FROM covered
