SELECT mid AS message_id, attribute_idx, attribute_key, attribute_value
FROM attribute
