WITH faulty AS (
    SELECT *, 'no_target' AS problem FROM attribute_ref
    WHERE r.isjourney IS NULL AND r.paxreference IS NULL AND r.tripsegmentreference IS NULL
    UNION ALL
    SELECT *, 'unknown_passenger'
    FROM attribute_ref AS x ANTI JOIN passenger ON x.mid = passenger.mid AND r.paxreference = p.id
    WHERE r.paxreference IS NOT NULL
    UNION ALL
    SELECT *, 'bad_segment_text' FROM attribute_ref
    WHERE r.tripsegmentreference IS NOT NULL AND named_segment IS NULL
    UNION ALL
    SELECT *, 'unknown_segment'
    FROM attribute_ref AS x ANTI JOIN segment ON x.mid = segment.mid AND named_segment = seg_idx
    WHERE named_segment IS NOT NULL
)
SELECT mid AS message_id, attribute_idx, reference_idx, problem, attribute_key,
    r.paxreference AS paxReference, r.tripsegmentreference AS tripSegmentReference
FROM faulty
