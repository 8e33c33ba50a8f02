-- messages: first_archived
WITH trait AS (
    SELECT DISTINCT mid, p.id, seg_idx, seg_seatMaps_idx, attribute_key, attribute_value
    FROM passenger JOIN leg USING (mid) JOIN attribute_ref USING (mid)
    WHERE p.id IS NOT NULL AND attribute_key IS NOT NULL
        AND a.value_stringvalue IS NOT NULL AND a.value_numbervalue IS NULL
        AND (r.isjourney IS NOT NULL OR r.paxreference = p.id OR named_segment = seg_idx)
)
SELECT attribute_key, attribute_value, cabin_zone, count(*) AS offers,
    count(DISTINCT mid) AS transactions, avg(price) AS mean_price
FROM trait JOIN pricing USING (mid) JOIN seat_types USING (seat_type)
WHERE price IS NOT NULL
GROUP BY ALL
