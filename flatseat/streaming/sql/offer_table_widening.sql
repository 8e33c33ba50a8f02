-- messages: identified
WITH stored AS (
    SELECT 'stream' AS store, mid, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx FROM offer_row
    UNION ALL
    SELECT 'load', mid, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx
    FROM offer_row SEMI JOIN earliest_captured USING (mid)
),
entry AS (
    SELECT stored.*, 'attribute' AS kind, attribute_key AS name, NULL AS is_available
    FROM stored JOIN candidate USING (mid, passengerId, seg_idx, seg_seatMaps_idx)
    WHERE loosely AND attribute_key IS NOT NULL AND attribute_value IS NOT NULL
    UNION ALL
    SELECT stored.*, 'seat_type', seat_type, is_available FROM stored JOIN typed_mark USING (mid)
)
SELECT store, kind, name,
    count(DISTINCT (mid, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx)) AS flat_rows,
    count(*) AS entries,
    sum(is_available)::BIGINT AS available
FROM entry
GROUP BY ALL
