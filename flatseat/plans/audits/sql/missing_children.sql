WITH owner (list_name, counts, length) AS (
    SELECT 'passengers', true, len(passengers) FROM msg
    UNION ALL SELECT 'segments', true, len(segments) FROM msg
    UNION ALL SELECT 'attributes', true, len(service_matches) FROM msg
    UNION ALL SELECT 'response_segments', true, len(response_segments) FROM msg
    UNION ALL SELECT 'pricings', true, len(pricings) FROM msg
    UNION ALL SELECT 'ptcs', true, len(p.ptcs) FROM passenger
    UNION ALL SELECT 'request_legs', true, len(s.seatmaps) FROM segment
    UNION ALL SELECT 'response_legs', true, len(rs.seatmaps) FROM response_segment
    UNION ALL SELECT 'references', true, len(a."references") FROM attribute
    UNION ALL SELECT 'seat_rows', true, len(rl.seatrows) FROM response_leg
    UNION ALL SELECT 'seats', true, len(w.seats) FROM seat_row
    UNION ALL SELECT 'services', true, len(g.optionalservices) FROM pricing
    UNION ALL SELECT 'taxes', true, len(v.taxes) FROM service
    UNION ALL SELECT 'annotations', true, len(v.annotations) FROM service
    UNION ALL SELECT unnest([
        'passengers', 'segments', 'attributes', 'response_segments', 'pricings', 'ptcs',
        'request_legs', 'response_legs', 'references', 'seat_rows', 'seats', 'services', 'taxes',
        'annotations'
    ]), false, NULL
)
SELECT list_name, count(*) FILTER (counts) AS parents,
    count(*) FILTER (counts AND length IS NULL) AS null_lists,
    count(*) FILTER (length = 0) AS empty_lists, coalesce(sum(length), 0)::BIGINT AS children
FROM owner
GROUP BY list_name
