-- messages: first_archived
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx,
    list(seat_type ORDER BY seat_type) AS seat_types,
    min(price) AS lowest_price, max(price) AS highest_price,
    picked, min(price) FILTER (chosen) AS offered_price, paid
FROM choice_option
GROUP BY ALL
