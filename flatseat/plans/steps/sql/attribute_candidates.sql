SELECT mid AS message_id, p.id AS passengerId, s.flight AS seg_flight, attribute_key
FROM passenger JOIN segment USING (mid) JOIN attribute USING (mid)
