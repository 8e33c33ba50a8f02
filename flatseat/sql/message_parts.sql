-- The lists of the messages in msg, opened one level at a time.
header AS (
    SELECT mid,
        transaction_id AS transactionId,
        account_codes[1] AS accountCodes,
        display_currency AS displayCurrency,
        merchandising_pos AS merchandisingPos,
        sales_city AS salesCity
    FROM msg
),
passenger AS (
    SELECT mid, (generate_subscripts(passengers, 1) - 1)::INT AS passenger_idx,
        unnest(passengers) AS p
    FROM msg
),
passenger_code AS (
    SELECT mid, passenger_idx, (generate_subscripts(p.ptcs, 1) - 1)::INT AS ptc_idx,
        p.id AS passengerId, unnest(p.ptcs) AS ptcs
    FROM passenger
),
segment AS (
    SELECT mid, (generate_subscripts(segments, 1) - 1)::INT AS seg_idx, unnest(segments) AS s
    FROM msg
),
leg AS (
    SELECT mid, seg_idx, (generate_subscripts(s.seatmaps, 1) - 1)::INT AS seg_seatMaps_idx,
        unnest(s.seatmaps) AS l
    FROM segment
),
segment_columns AS (
    SELECT mid, seg_idx,
        s.arrivalTime AS seg_arrivalTime,
        s.bookingCode AS seg_bookingCode,
        s.cabin AS seg_cabin,
        s.departureTime AS seg_departureTime,
        s.destinationAirport AS seg_destinationAirport,
        s.fareBasisCode AS seg_fareBasisCode,
        s.flight AS seg_flight,
        s.originAirport AS seg_originAirport,
        s.ticketDesignator AS seg_ticketDesignator
    FROM segment
),
leg_columns AS (
    SELECT mid, seg_idx, seg_seatMaps_idx,
        l.aircraftEquipmentId AS seg_seatMaps_aircraftEquipmentId,
        l.cabin AS seg_seatMaps_cabin,
        l.departureTime AS seg_seatMaps_departureTime,
        l.destinationAirport AS seg_seatMaps_destinationAirport,
        l.exitAvailableSeatCount AS seg_seatMaps_exitAvailableSeatCount,
        l.flight AS seg_seatMaps_flight,
        l.originAirport AS seg_seatMaps_originAirport,
        l.regularAvailableSeatCount AS seg_seatMaps_regularAvailableSeatCount
    FROM leg
),
leg_row AS (
    SELECT mid, transactionId, passengerId, seg_idx, seg_seatMaps_idx, passenger_idx, ptc_idx, ptcs
    FROM header JOIN passenger_code USING (mid) JOIN leg USING (mid)
),
-- A distinct passenger id that has a code, on a leg.
slot AS (
    SELECT mid, transactionId, passengerId, seg_idx, seg_seatMaps_idx,
        first(ptcs ORDER BY passenger_idx, ptc_idx) AS first_code, list(DISTINCT ptcs) AS codes
    FROM leg_row
    GROUP BY ALL
),

attribute AS (
    SELECT mid, attribute_idx, a, a.key AS attribute_key,
        CASE
            WHEN a.value_numbervalue IS NULL THEN a.value_stringvalue
            WHEN a.value_numbervalue = 0
                OR (abs(a.value_numbervalue) >= 1e-3 AND abs(a.value_numbervalue) < 1e7)
                THEN a.value_numbervalue::VARCHAR
            ELSE regexp_replace(
                format('{:.14e}', a.value_numbervalue), '(\.\d+?)0*e\+?(-?)0*(\d+)', '\1E\2\3')
        END AS attribute_value
    FROM (
        SELECT mid, (generate_subscripts(service_matches, 1) - 1)::INT AS attribute_idx,
            unnest(service_matches) AS a
        FROM msg
    )
),
attribute_ref AS (
    SELECT *,
        CASE WHEN regexp_full_match(r.tripsegmentreference, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(r.tripsegmentreference) AS INT) END AS named_segment
    FROM (
        SELECT *, (generate_subscripts(a."references", 1) - 1)::INT AS reference_idx,
            unnest(a."references") AS r
        FROM attribute
    )
),
candidate AS (
    SELECT *,
        coalesce(r.isjourney IS NOT NULL OR r.paxreference = passengerId OR named_segment = seg_idx,
            false) AS loosely,
        coalesce(CASE
            WHEN r.isjourney THEN true
            WHEN r.paxreference IS NULL THEN named_segment = seg_idx
            WHEN r.tripsegmentreference IS NULL THEN r.paxreference = passengerId
            ELSE r.paxreference = passengerId AND named_segment = seg_idx
        END, false) AS strictly
    FROM slot JOIN attribute_ref USING (mid)
),
-- The slots that some reference covers under each rule, with their attribute columns.
covered_by_rule AS (
    SELECT rule, mid, transactionId, passengerId, seg_idx, seg_seatMaps_idx,
        first(first_code) AS first_code,
        first(codes) AS codes,
        list((attribute_key, attribute_value) ORDER BY attribute_idx, reference_idx)
            FILTER (attribute_value IS NOT NULL) AS entries
    FROM (
        SELECT 'any' AS rule, * FROM candidate WHERE loosely
        UNION ALL SELECT 'all', * FROM candidate WHERE strictly
    )
    GROUP BY ALL
),
attribute_columns AS (
    SELECT * EXCLUDE (entries),
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'bag_count'] AS osm_bag_count,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'bundle'] AS osm_bundle,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'demand_index'] AS osm_demand_index,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'fare_brand'] AS osm_fare_brand,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'lead_days'] AS osm_lead_days,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'miles'] AS osm_miles,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'party_size'] AS osm_party_size,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'promo'] AS osm_promo,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'tier'] AS osm_tier,
        [e[2] FOR e IN coalesce(entries, []) IF e[1] = 'trip_kind'] AS osm_trip_kind
    FROM covered_by_rule
),
covered AS (
    FROM attribute_columns WHERE rule = 'any'
),

response_segment AS (
    SELECT mid, (generate_subscripts(response_segments, 1) - 1)::INT AS seg_idx,
        unnest(response_segments) AS rs
    FROM msg
),
response_leg AS (
    SELECT mid, seg_idx, (generate_subscripts(rs.seatmaps, 1) - 1)::INT AS seg_seatMaps_idx,
        unnest(rs.seatmaps) AS rl
    FROM response_segment
),
seat_row AS (
    SELECT mid, seg_idx, seg_seatMaps_idx,
        (generate_subscripts(rl.seatrows, 1) - 1)::INT AS row_idx,
        unnest(rl.seatrows) AS w
    FROM response_leg
),
seat AS (
    SELECT *, substr(t.pricingreferences[1].pricingid, 4, 3) AS seat_type
    FROM (
        SELECT * EXCLUDE (w), w.id AS seat_row_id,
            [f.description FOR f IN w.features] AS seat_row_features,
            (generate_subscripts(w.seats, 1) - 1)::INT AS seat_idx, unnest(w.seats) AS t
        FROM seat_row
    )
),
feature AS (
    SELECT *, (generate_subscripts(t.features, 1) - 1)::INT AS feature_idx,
        unnest(t.features).description AS description
    FROM seat
),
mark AS (
    SELECT *, (description = 'SEAT_AVAILABLE')::INT AS is_available
    FROM feature
    WHERE description IN ('SEAT_AVAILABLE', 'SEAT_OCCUPIED')
),
typed_mark AS (
    FROM mark WHERE seat_type IS NOT NULL
),
leg_tally AS (
    SELECT mid, seg_idx, seg_seatMaps_idx, seat_type,
        count(*)::INT AS seat_count, sum(is_available)::INT AS seats_available
    FROM typed_mark
    GROUP BY ALL
),
-- Seat columns for each leg, and for each whole message under null positions.
seat_columns AS (
    SELECT mid, seg_idx, seg_seatMaps_idx, coalesce(COLUMNS('_(count|available)$'), 0)::INT
    FROM (
        PIVOT (
            FROM leg_tally
            UNION ALL SELECT mid, NULL, NULL, seat_type, seat_count, seats_available FROM leg_tally
        )
        ON seat_type IN (
            'BHA', 'BHM', 'BHW', 'FZA', 'FZM', 'FZW', 'LRA', 'LRM', 'LRW',
            'QZA', 'QZM', 'QZW', 'XTA', 'XTM', 'XTW'
        )
        USING sum(seat_count) AS count, sum(seats_available) AS available
        GROUP BY mid, seg_idx, seg_seatMaps_idx
    )
),
message_seat_columns AS (
    SELECT * EXCLUDE (seg_idx, seg_seatMaps_idx) FROM seat_columns WHERE seg_idx IS NULL
),

pricing AS (
    SELECT *, substr(g.pricingid, 4, 3) AS seat_type, g.optionalservices[1] AS terms,
        CASE WHEN regexp_full_match(terms['price'], '-?[0-9]{1,9}(\.[0-9]{1,2})?')
            THEN try_cast(terms['price'] AS DECIMAL(12, 2)) END AS price
    FROM (
        SELECT mid, (generate_subscripts(pricings, 1) - 1)::INT AS pricing_idx,
            unnest(pricings) AS g
        FROM msg
    )
),
service_columns AS (
    SELECT mid, pricing_idx, seat_type AS resp_pricing_pricingId,
        terms.attributeGroup AS optionalServices_attributeGroup,
        terms.carrier AS optionalServices_carrier,
        terms.commercialName AS optionalServices_commercialName,
        terms.concurrence AS optionalServices_concurrence,
        terms.displayPrice AS optionalServices_displayPrice,
        terms.displayTotal AS optionalServices_displayTotal,
        terms.industryOrCarrier AS optionalServices_industryOrCarrier,
        terms.mustCheckAvailability AS optionalServices_mustCheckAvailability,
        terms.price AS optionalServices_price,
        terms.reasonForIssuance AS optionalServices_reasonForIssuance,
        terms.refundReissuable AS optionalServices_refundReissuable,
        terms.salePrice AS optionalServices_salePrice,
        terms.subcode AS optionalServices_subcode,
        terms.subcodeApplication AS optionalServices_subcodeApplication,
        [x.displayprice FOR x IN terms.taxes] AS optionalServices_taxes
    FROM pricing
),
service AS (
    SELECT mid, pricing_idx, seat_type,
        (generate_subscripts(g.optionalservices, 1) - 1)::INT AS service_idx,
        unnest(g.optionalservices) AS v
    FROM pricing
),
tax AS (
    SELECT *,
        CASE WHEN regexp_full_match(x.price, '-?[0-9]{1,9}(\.[0-9]{1,2})?')
            THEN try_cast(x.price AS DECIMAL(12, 2)) END AS tax_amount
    FROM (
        SELECT * EXCLUDE (v), (generate_subscripts(v.taxes, 1) - 1)::INT AS tax_idx,
            unnest(v.taxes) AS x
        FROM service
    )
),
annotation AS (
    SELECT * EXCLUDE (v), (generate_subscripts(v.annotations, 1) - 1)::INT AS annotation_idx,
        unnest(v.annotations) AS n
    FROM service
),
selected AS (
    SELECT *, starts_with(n.name, '__rule_lookup_row') AS is_row,
        CASE WHEN is_row THEN substr(n.name, 19, 3) ELSE n.name END AS label
    FROM annotation
    WHERE is_row OR n.name IN ('BE 7Day', 'rfisc')
),
annotation_columns AS (
    SELECT mid, pricing_idx,
        list(label ORDER BY service_idx, annotation_idx) AS annotation_names,
        flatten(list(n.values ORDER BY service_idx, annotation_idx)) AS annotation_values
    FROM selected
    GROUP BY ALL
),
row_value AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(text) AS INT) END AS number
    FROM (
        SELECT *, generate_subscripts(n.values, 1) - 1 AS value_idx, unnest(n.values) AS text
        FROM selected
        WHERE is_row
    )
),
hit AS (
    SELECT DISTINCT mid, pricing_idx, label AS table_code, number::BIGINT AS row_no
    FROM row_value
    WHERE number IS NOT NULL
),

-- The covered slots that have a whole row key, in messages with a mark on a typed seat.
offered_slot AS (
    FROM covered
    SEMI JOIN typed_mark USING (mid)
    WHERE transactionId IS NOT NULL AND passengerId IS NOT NULL
),
offer_row AS (
    SELECT mid, o.transactionId, passengerId, seg_idx, seg_seatMaps_idx,
        header.* EXCLUDE (mid, transactionId),
        first_code AS ptcs,
        segment_columns.* EXCLUDE (mid, seg_idx),
        COLUMNS('^osm_'),
        message_seat_columns.* EXCLUDE (mid),
        service_columns.* EXCLUDE (mid),
        annotation_names, annotation_values
    FROM offered_slot AS o
    JOIN header USING (mid)
    JOIN segment_columns USING (mid, seg_idx)
    JOIN message_seat_columns USING (mid)
    JOIN service_columns USING (mid)
    JOIN annotation_columns USING (mid, pricing_idx)
),

-- Each seat type that a passenger could buy on a response leg, and whether they did.
choice_option AS (
    SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, leg_tally.seat_type,
        price, seat_count, seats_available, cabin_zone, placement, picked, paid,
        coalesce(picked = leg_tally.seat_type, false) AS chosen
    FROM header
    JOIN (SELECT DISTINCT mid, p.id AS passengerId FROM passenger WHERE p.id IS NOT NULL)
        USING (mid)
    JOIN leg_tally USING (mid)
    JOIN seat_types USING (seat_type)
    JOIN (SELECT mid, seat_type, min(price) AS price FROM pricing GROUP BY ALL)
        USING (mid, seat_type)
    LEFT JOIN (
        SELECT transaction_id AS transactionId, passenger_id AS passengerId,
            segment_no AS seg_idx, leg_no AS seg_seatMaps_idx, seat_type AS picked, paid
        FROM seat_choices
        QUALIFY 1 = row_number() OVER (
            PARTITION BY transaction_id, passenger_id, segment_no, leg_no
            ORDER BY chosen_at DESC, choice_id DESC
        )
    ) USING (transactionId, passengerId, seg_idx, seg_seatMaps_idx)
    WHERE seats_available > 0 AND price IS NOT NULL
)
