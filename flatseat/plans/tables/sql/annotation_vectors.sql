SELECT mid AS message_id, pricing_idx, transactionId, seat_type, annotation_names, annotation_values
FROM annotation_columns JOIN pricing USING (mid, pricing_idx) JOIN header USING (mid)
