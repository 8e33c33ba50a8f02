SELECT mid AS message_id, transactionId, passengerId, seg_idx, seg_seatMaps_idx, attribute_key,
    coalesce(
        list(attribute_value ORDER BY attribute_idx) FILTER (attribute_value IS NOT NULL), []
    ) AS attribute_values
FROM candidate
WHERE loosely AND attribute_key IS NOT NULL
GROUP BY ALL
