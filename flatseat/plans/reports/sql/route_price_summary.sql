-- messages: first_archived
SELECT l.originairport AS originAirport, l.destinationairport AS destinationAirport,
    l.cabin AS cabin, seat_type, count(*) AS offers, count(DISTINCT mid) AS transactions,
    min(price) AS min_price, max(price) AS max_price,
    avg(price) AS mean_price, median(price::DOUBLE) AS median_price
FROM leg
JOIN leg_tally USING (mid, seg_idx, seg_seatMaps_idx)
JOIN pricing USING (mid, seat_type)
WHERE price IS NOT NULL
GROUP BY ALL
