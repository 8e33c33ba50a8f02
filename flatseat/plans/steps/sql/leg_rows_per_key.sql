SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, count(*) AS row_count
FROM leg_row
GROUP BY ALL
