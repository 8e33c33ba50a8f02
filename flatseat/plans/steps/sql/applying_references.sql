SELECT mid AS message_id, passengerId, seg_idx, seg_seatMaps_idx,
    (dense_rank() OVER (PARTITION BY mid ORDER BY attribute_idx, reference_idx) - 1)::INT
        AS reference_no,
    attribute_key, attribute_value
FROM candidate
QUALIFY loosely
