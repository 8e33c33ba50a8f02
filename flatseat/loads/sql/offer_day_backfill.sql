-- messages: first_captured
WITH flat_row AS (
    SELECT seen_at::DATE AS day, day BETWEEN DATE '2025-03-27' AND DATE '2025-03-28' AS rebuilt,
        transactionId, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx, count(*) AS labels
    FROM msg JOIN offered_slot USING (mid) JOIN selected USING (mid)
    WHERE is_row OR NOT rebuilt
    GROUP BY ALL
)
SELECT day, count(*) AS flat_rows, count(DISTINCT transactionId) AS transactions,
    sum(labels)::BIGINT AS labels, rebuilt
FROM flat_row
GROUP BY ALL
