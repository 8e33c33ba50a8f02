-- messages: first_archived
SELECT l.flight AS flight,
    (try_cast(regexp_extract(l.departuretime, '^\d{4}-\d\d-\d\d') AS DATE) - seen_at::DATE)::INT
        AS days_before,
    count(DISTINCT (mid, seg_idx, seg_seatMaps_idx)) AS observations,
    count(*) AS seat_count, sum(is_available)::BIGINT AS seats_available,
    avg(is_available) AS available_share
FROM msg JOIN leg USING (mid) JOIN typed_mark USING (mid, seg_idx, seg_seatMaps_idx)
WHERE flight IS NOT NULL AND days_before IS NOT NULL
GROUP BY ALL
