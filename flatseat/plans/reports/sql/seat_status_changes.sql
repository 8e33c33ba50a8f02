WITH sighting AS (
    SELECT l.flight AS flight, l.departuretime AS departureTime, l.cabin AS cabin,
        seat_row_id, t.seatid AS seat_id, seen_at, mid, min(is_available) AS free
    FROM msg JOIN leg USING (mid) JOIN mark USING (mid, seg_idx, seg_seatMaps_idx)
    GROUP BY ALL
),
step AS (
    SELECT *, free - lag(free) OVER (
        PARTITION BY flight, departureTime, cabin, seat_row_id, seat_id ORDER BY seen_at, mid
    ) AS change
    FROM sighting
    WHERE flight || departureTime || cabin || seat_row_id || seat_id IS NOT NULL
)
SELECT flight, departureTime, cabin, count(DISTINCT (seat_row_id, seat_id)) AS seats,
    count(*) AS sightings, count(*) FILTER (change < 0) AS taken,
    count(*) FILTER (change > 0) AS released
FROM step
GROUP BY ALL
