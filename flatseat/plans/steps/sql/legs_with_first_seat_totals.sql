WITH first_totals AS (
    SELECT transactionId, passengerId, slot.seg_idx, slot.seg_seatMaps_idx,
        count(is_available)::INT AS seat_count,
        coalesce(sum(is_available), 0)::INT AS seats_available
    FROM slot SEMI JOIN first_archived USING (mid) LEFT JOIN typed_mark USING (mid)
    GROUP BY ALL
)
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, mid AS message_id, ptcs,
    seat_count, seats_available
FROM leg_row JOIN first_totals USING (transactionId, passengerId, seg_idx, seg_seatMaps_idx)
