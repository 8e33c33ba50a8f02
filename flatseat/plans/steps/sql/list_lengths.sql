SELECT message_id,
    coalesce(len(passengers), 0)::INT AS passengers,
    coalesce(len(segments), 0)::INT AS segments,
    coalesce(len(service_matches), 0)::INT AS attributes,
    coalesce(len(pricings), 0)::INT AS pricings
FROM offer_messages
