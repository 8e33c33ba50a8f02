WITH request_side AS (
    SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, unnest(codes) AS ptcs FROM covered
),
seat_side AS (
    SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx
    FROM slot SEMI JOIN typed_mark USING (mid)
),
per_key AS (
    SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, count(*) AS pairs
    FROM request_side NATURAL JOIN seat_side
    GROUP BY ALL
)
SELECT (SELECT count(*) FROM request_side) AS left_rows,
    (SELECT count(*) FROM seat_side) AS right_rows,
    (SELECT coalesce(sum(pairs), 0)::BIGINT FROM per_key) AS joined_rows,
    (SELECT count(*) FROM request_side NATURAL ANTI JOIN per_key) AS left_unmatched,
    (SELECT count(*) FROM seat_side NATURAL ANTI JOIN per_key) AS right_unmatched,
    (SELECT coalesce(max(pairs), 0) FROM per_key) AS max_pairs
