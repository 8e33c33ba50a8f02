-- messages: captured
SELECT envelope_id,
    CASE
        WHEN body_bytes = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'not_text'
        WHEN doc IS NULL THEN 'malformed'
        WHEN transactionId IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS status,
    body_bytes, transactionId, counts.* EXCLUDE (mid)
FROM envelope
LEFT JOIN (
    SELECT mid, sales_city AS salesCity,
        coalesce(len(passengers), 0)::INT AS passengers,
        coalesce(len(segments), 0)::INT AS segments,
        coalesce(len(service_matches), 0)::INT AS attributes,
        coalesce(len(pricings), 0)::INT AS pricings
    FROM msg
) AS counts ON mid = envelope_id
