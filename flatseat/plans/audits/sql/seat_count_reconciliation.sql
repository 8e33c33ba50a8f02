WITH asked AS (
    SELECT mid, seg_idx, seg_seatMaps_idx, true AS in_request,
        l.exitavailableseatcount + l.regularavailableseatcount AS stated
    FROM leg
),
free_seat AS (
    SELECT DISTINCT mid, seg_idx, seg_seatMaps_idx, row_idx, seat_idx
    FROM mark
    WHERE is_available = 1
),
answered AS (
    SELECT mid, seg_idx, seg_seatMaps_idx, count(seat_idx) AS counted
    FROM response_leg LEFT JOIN free_seat USING (mid, seg_idx, seg_seatMaps_idx)
    GROUP BY ALL
)
SELECT mid AS message_id, seg_idx, seg_seatMaps_idx,
    CASE
        WHEN counted IS NULL THEN 'request_only'
        WHEN in_request IS NULL THEN 'response_only'
        WHEN stated IS NULL THEN 'not_stated'
        WHEN stated <> counted THEN 'differs'
    END AS problem,
    stated, counted
FROM asked FULL JOIN answered USING (mid, seg_idx, seg_seatMaps_idx)
WHERE problem IS NOT NULL
