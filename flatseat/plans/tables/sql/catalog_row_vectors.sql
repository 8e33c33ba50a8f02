SELECT mid AS message_id, pricing_idx, selected.seat_type,
    list(selected.label ORDER BY service_idx, annotation_idx) AS table_names,
    list(number ORDER BY service_idx, annotation_idx) AS table_rows
FROM selected
LEFT JOIN (FROM row_value WHERE value_idx = 0) USING (mid, pricing_idx, service_idx, annotation_idx)
WHERE selected.is_row
GROUP BY ALL
