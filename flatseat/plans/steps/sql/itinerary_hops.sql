SELECT message_id,
    [s.originairport || '-' || s.destinationairport FOR s IN coalesce(segments, [])] AS hops
FROM offer_messages
