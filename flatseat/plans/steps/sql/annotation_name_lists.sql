SELECT mid AS message_id, pricing_idx,
    list(n.name ORDER BY service_idx, annotation_idx) AS annotation_names
FROM selected
GROUP BY ALL
