WITH daily AS (
    SELECT l.flight AS flight, seat_type, seen_at::DATE AS day,
        min(price) AS lowest_price, count(*) AS quotes
    FROM msg
    JOIN leg USING (mid)
    JOIN leg_tally USING (mid, seg_idx, seg_seatMaps_idx)
    JOIN pricing USING (mid, seat_type)
    JOIN seat_types USING (seat_type)
    WHERE l.flight IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, earlier.day AS previous_day, earlier.lowest_price AS previous_price
FROM daily AS today
ASOF JOIN daily AS earlier
    ON today.flight = earlier.flight AND today.seat_type = earlier.seat_type
    AND today.day > earlier.day
WHERE today.lowest_price <> earlier.lowest_price
