SELECT mid AS message_id, * EXCLUDE (mid)
FROM segment_columns
