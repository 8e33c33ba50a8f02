SELECT mid AS message_id, pricing_idx, annotation_values
FROM annotation_columns
