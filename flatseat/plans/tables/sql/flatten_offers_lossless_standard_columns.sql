-- messages: first_or_unidentified
WITH traveller AS (
    SELECT mid, p.id AS passengerId, flatten(list(p.ptcs ORDER BY passenger_idx))[1] AS ptcs
    FROM passenger
    GROUP BY ALL
),
every_slot AS (
    SELECT mid, transactionId, passengerId, seg_idx, seg_seatMaps_idx,
        header.* EXCLUDE (mid, transactionId),
        ptcs,
        segment_columns.* EXCLUDE (mid, seg_idx)
    FROM header
    LEFT JOIN traveller USING (mid)
    LEFT JOIN segment_columns USING (mid)
    LEFT JOIN leg USING (mid, seg_idx)
),
-- Attributes also reach the rows that lack a code or a leg.
with_entries AS (
    SELECT e.*, coalesce(
        list((attribute_key, attribute_value) ORDER BY attribute_idx)
            FILTER (attribute_value IS NOT NULL),
        []
    ) AS entries
    FROM every_slot AS e
    LEFT JOIN attribute_ref AS x
        ON e.mid = x.mid
        AND (r.isjourney IS NOT NULL OR r.paxreference = passengerId OR named_segment = seg_idx)
    GROUP BY ALL
),
with_attributes AS (
    SELECT * EXCLUDE (entries),
        [e[2] FOR e IN entries IF e[1] = 'bag_count'] AS osm_bag_count,
        [e[2] FOR e IN entries IF e[1] = 'bundle'] AS osm_bundle,
        [e[2] FOR e IN entries IF e[1] = 'demand_index'] AS osm_demand_index,
        [e[2] FOR e IN entries IF e[1] = 'fare_brand'] AS osm_fare_brand,
        [e[2] FOR e IN entries IF e[1] = 'lead_days'] AS osm_lead_days,
        [e[2] FOR e IN entries IF e[1] = 'miles'] AS osm_miles,
        [e[2] FOR e IN entries IF e[1] = 'party_size'] AS osm_party_size,
        [e[2] FOR e IN entries IF e[1] = 'promo'] AS osm_promo,
        [e[2] FOR e IN entries IF e[1] = 'tier'] AS osm_tier,
        [e[2] FOR e IN entries IF e[1] = 'trip_kind'] AS osm_trip_kind
    FROM with_entries
)
SELECT mid AS envelope_id,
    with_attributes.* EXCLUDE (mid),
    coalesce(COLUMNS('^[A-Z]{3}_(count|available)$'), 0),
    service_columns.* EXCLUDE (mid),
    CASE WHEN pricing_idx IS NOT NULL THEN coalesce(annotation_names, []) END AS annotation_names,
    CASE WHEN pricing_idx IS NOT NULL THEN coalesce(annotation_values, []) END AS annotation_values
FROM with_attributes
LEFT JOIN message_seat_columns USING (mid)
LEFT JOIN service_columns USING (mid)
LEFT JOIN annotation_columns USING (mid, pricing_idx)
