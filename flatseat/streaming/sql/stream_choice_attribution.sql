SELECT choice_id, msg.mid AS message_id, transaction_id AS transactionId, chosen_at,
    seen_at AS received_at, c.seat_type, paid, min(price) AS offered_price
FROM seat_choices AS c
JOIN msg USING (transaction_id)
LEFT JOIN pricing ON pricing.mid = msg.mid AND pricing.seat_type = c.seat_type
WHERE chosen_at BETWEEN seen_at AND seen_at + INTERVAL 30 MINUTE
GROUP BY ALL
