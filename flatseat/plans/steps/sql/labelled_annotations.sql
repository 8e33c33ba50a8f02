SELECT mid AS message_id, pricing_idx, service_idx, annotation_idx, n.name AS annotation_name, label
FROM selected
