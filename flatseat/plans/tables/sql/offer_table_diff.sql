-- messages: identified
WITH build AS (
    SELECT unnest(['old', 'new']) AS side, unnest([min(mid), max(mid)]) AS mid
    FROM msg
    GROUP BY transaction_id
),
built AS (
    SELECT *, {
        'transactionId': transactionId, 'passengerId': passengerId, 'seg_idx': seg_idx,
        'seg_seatMaps_idx': seg_seatMaps_idx, 'pricing_idx': pricing_idx
    } AS offer
    FROM build JOIN offer_row USING (mid)
),
-- Every compared cell that is not null, empty or 0, as text.
cell AS (
    UNPIVOT (
        SELECT side, offer, COLUMNS('^(resp_pricing|optionalServices)_')::VARCHAR
        FROM (SELECT * EXCLUDE (optionalServices_taxes) FROM built)
    ) ON COLUMNS(* EXCLUDE (side, offer)) INTO NAME name VALUE content
),
cells AS (
    FROM cell
    UNION ALL
    SELECT side, offer, 'osm_' || attribute_key,
        to_json(list(attribute_value ORDER BY attribute_idx, reference_idx))::VARCHAR
    FROM built JOIN candidate USING (mid, passengerId, seg_idx, seg_seatMaps_idx)
    WHERE loosely AND attribute_key IS NOT NULL AND attribute_value IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT side, offer, seat_type || '_count', count(*)::VARCHAR
    FROM built JOIN typed_mark USING (mid)
    GROUP BY ALL
    UNION ALL
    SELECT side, offer, seat_type || '_available', count(*)::VARCHAR
    FROM built JOIN typed_mark USING (mid)
    WHERE is_available = 1
    GROUP BY ALL
),
differing AS (
    SELECT offer, list(DISTINCT name ORDER BY name) AS names
    FROM (SELECT offer, name FROM cells GROUP BY offer, name, content HAVING count(*) = 1)
    GROUP BY offer
),
paired AS (
    SELECT offer,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'old' THEN 'removed' ELSE 'added' END
            AS change,
        min(optionalServices_price) FILTER (side = 'old') AS old_price,
        min(optionalServices_price) FILTER (side = 'new') AS new_price
    FROM built
    GROUP BY offer
)
SELECT unnest(paired.offer), change,
    CASE WHEN change = 'changed' THEN names ELSE [] END AS changed_columns,
    old_price, new_price
FROM paired LEFT JOIN differing USING (offer)
WHERE change <> 'changed' OR names IS NOT NULL
