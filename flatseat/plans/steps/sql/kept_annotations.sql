SELECT mid AS message_id, pricing_idx, service_idx, annotation_idx,
    n.name AS annotation_name, n.values AS annotation_values
FROM selected
