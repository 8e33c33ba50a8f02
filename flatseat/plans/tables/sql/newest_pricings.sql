SELECT (row_number() OVER (ORDER BY seen_at DESC, mid DESC, pricing_idx))::INT AS preview_no,
    mid AS message_id, pricing_idx, seen_at AS received_at, transaction_id AS transactionId,
    g.pricingid AS pricingId, terms.displaytotal AS displayTotal
FROM pricing JOIN msg USING (mid)
QUALIFY preview_no <= 20
