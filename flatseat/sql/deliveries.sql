-- Sets of messages in one shape: mid (the id of the delivery), seen_at, and the ten stored columns.
archived AS (
    SELECT message_id AS mid, received_at AS seen_at, * EXCLUDE (message_id, received_at)
    FROM offer_messages
),
first_archived AS (
    FROM archived
    WHERE transaction_id IS NOT NULL
    QUALIFY mid = min(mid) OVER (PARTITION BY transaction_id)
),

-- Every captured row. doc is its JSON text if the body is readable.
record AS (
    SELECT *,
        try(decode(body)) AS payload,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc,
        doc ->> '$."request.transactionId"' AS transactionId,
        coalesce(octet_length(body), 0) AS body_bytes
    FROM offer_envelopes
),
envelope AS (
    SELECT DISTINCT ON (envelope_id) * FROM record
),
parsed AS (
    SELECT envelope_id, enqueued_at, from_json(doc, '{
        "request.transactionId": "VARCHAR",
        "request.criteria.accountCodes": ["VARCHAR"],
        "request.criteria.displayCurrency": "VARCHAR",
        "request.criteria.merchandisingPos": "VARCHAR",
        "request.criteria.salesCity": "VARCHAR",
        "request.criteria.passengers": [{"id": "VARCHAR", "ptcs": ["VARCHAR"]}],
        "request.criteria.segments": [{
            "arrivalTime": "VARCHAR", "bookingCode": "VARCHAR", "cabin": "VARCHAR",
            "departureTime": "VARCHAR", "destinationAirport": "VARCHAR", "fareBasisCode": "VARCHAR",
            "flight": "VARCHAR", "originAirport": "VARCHAR", "ticketDesignator": "VARCHAR",
            "seatMaps": [{
                "aircraftEquipmentId": "VARCHAR", "cabin": "VARCHAR", "departureTime": "VARCHAR",
                "destinationAirport": "VARCHAR", "exitAvailableSeatCount": "BIGINT",
                "flight": "VARCHAR", "originAirport": "VARCHAR",
                "regularAvailableSeatCount": "BIGINT"}]}],
        "request.criteria.optionalServiceMatches": [{
            "key": "VARCHAR", "value.numberValue": "DOUBLE", "value.stringValue": "VARCHAR",
            "references": [{
                "isJourney": "BOOLEAN", "paxReference": "VARCHAR",
                "tripSegmentReference": "VARCHAR"}]}],
        "response.segments": [{"seatMaps": [{"seatRows": [{
            "id": "VARCHAR", "features": [{"description": "VARCHAR"}],
            "seats": [{
                "seatId": "VARCHAR", "features": [{"description": "VARCHAR"}],
                "pricingReferences": [{"pricingId": "VARCHAR"}]}]}]}]}],
        "response.pricings": [{"pricingId": "VARCHAR", "optionalServices": [{
            "attributeGroup": "VARCHAR", "carrier": "VARCHAR", "commercialName": "VARCHAR",
            "concurrence": "VARCHAR", "displayPrice": "VARCHAR", "displayTotal": "VARCHAR",
            "industryOrCarrier": "VARCHAR", "mustCheckAvailability": "BOOLEAN", "price": "VARCHAR",
            "reasonForIssuance": "VARCHAR", "refundReissuable": "VARCHAR", "salePrice": "VARCHAR",
            "subcode": "VARCHAR", "subcodeApplication": "VARCHAR",
            "taxes": [{
                "code": "VARCHAR", "country": "VARCHAR", "displayPrice": "VARCHAR",
                "price": "VARCHAR", "salePrice": "VARCHAR"}],
            "annotations": [{"name": "VARCHAR", "values": ["VARCHAR"]}],
            "segments": [{"legs": [{
                "distance": "BIGINT", "duration": "BIGINT",
                "aircraft": "VARCHAR", "aircraftFamily": "VARCHAR"}]}]}]}]
    }') AS m
    FROM envelope
    WHERE doc IS NOT NULL
),
captured AS (
    SELECT envelope_id AS mid,
        enqueued_at AS seen_at,
        m."request.transactionId" AS transaction_id,
        m."request.criteria.accountCodes" AS account_codes,
        m."request.criteria.displayCurrency" AS display_currency,
        m."request.criteria.merchandisingPos" AS merchandising_pos,
        m."request.criteria.salesCity" AS sales_city,
        m."request.criteria.passengers" AS passengers,
        m."request.criteria.segments" AS segments,
        list_transform(m."request.criteria.optionalServiceMatches", lambda a: {
            'key': a.key,
            'value_numbervalue': a."value.numberValue",
            'value_stringvalue': a."value.stringValue",
            'references': a."references"
        }) AS service_matches,
        m."response.segments" AS response_segments,
        m."response.pricings" AS pricings
    FROM parsed
),
identified AS (
    FROM captured WHERE transaction_id IS NOT NULL
),
first_captured AS (
    FROM identified QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY mid) = 1
),
first_or_unidentified AS (
    FROM first_captured UNION ALL FROM captured WHERE transaction_id IS NULL
),
earliest_captured AS (
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seen_at, mid) = 1
),
latest_captured AS (
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seen_at DESC, mid DESC) = 1
)
