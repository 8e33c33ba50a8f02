WITH snapshot AS (
    SELECT l.flight AS flight, l.departuretime AS departureTime, l.cabin AS cabin,
        mid AS message_id, seen_at AS received_at, seg_idx, seg_seatMaps_idx,
        count(*)::INT AS seat_count, sum(is_available)::INT AS seats_available
    FROM msg JOIN leg USING (mid) JOIN mark USING (mid, seg_idx, seg_seatMaps_idx)
    WHERE flight || departureTime || cabin IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (seg_idx, seg_seatMaps_idx),
    count(*) OVER (PARTITION BY flight, departureTime, cabin) AS snapshots
FROM snapshot
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight, departureTime, cabin
    ORDER BY received_at DESC, message_id DESC, seg_idx DESC, seg_seatMaps_idx DESC
)
