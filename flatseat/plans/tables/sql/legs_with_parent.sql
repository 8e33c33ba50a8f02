SELECT leg.mid AS message_id, seg_idx, seg_seatMaps_idx, transactionId, l.flight AS flight,
    parent.mid AS parent_message_id, parent.seen_at AS parent_received_at,
    parent.sales_city AS salesCity, coalesce(len(parent.pricings), 0)::INT AS parent_pricings
FROM leg
JOIN header USING (mid)
JOIN first_archived AS parent ON parent.transaction_id = header.transactionId
