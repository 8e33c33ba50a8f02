SELECT mid AS message_id, attribute_idx, reference_idx,
    r.tripsegmentreference AS tripSegmentReference, named_segment AS seg_idx
FROM attribute_ref
