SELECT transactionId, passengerId, slot.seg_idx, slot.seg_seatMaps_idx,
    count(DISTINCT mid) AS messages, count(*) AS unpriced_marks
FROM slot JOIN mark USING (mid)
WHERE t.pricingreferences IS NULL
GROUP BY ALL
