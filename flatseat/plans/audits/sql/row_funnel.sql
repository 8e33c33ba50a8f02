-- messages: first_captured
SELECT *
FROM (VALUES
    (1, 'envelopes', (SELECT count(*) FROM record)),
    (2, 'readable', (SELECT count(doc) FROM record)),
    (3, 'transactions', (SELECT count(*) FROM msg)),
    (4, 'passenger_codes', (SELECT count(*) FROM passenger_code)),
    (5, 'segments', (SELECT count(*) FROM passenger_code JOIN segment USING (mid))),
    (6, 'legs', (SELECT count(*) FROM leg_row)),
    (7, 'candidates', (SELECT count(*) FROM leg_row JOIN attribute_ref USING (mid))),
    (8, 'matches', (
        SELECT count(*)
        FROM leg_row JOIN attribute_ref USING (mid)
        WHERE r.isjourney IS NOT NULL OR r.paxreference = passengerId OR named_segment = seg_idx
    )),
    (9, 'row_keys', (SELECT count(passengerId) FROM covered)),
    (10, 'with_seats', (SELECT count(*) FROM offered_slot)),
    (11, 'offers', (SELECT count(*) FROM offered_slot JOIN pricing USING (mid))),
    (12, 'flat_rows', (SELECT count(*) FROM offer_row))
) AS stages (stage_no, stage, row_count)
