WITH quote AS (
    SELECT seat_type, price,
        string_agg(table_code || ':' || row_no, ',' ORDER BY table_code, row_no) AS hit_set
    FROM pricing JOIN hit USING (mid, pricing_idx)
    WHERE seat_type IS NOT NULL AND price IS NOT NULL
    GROUP BY mid, pricing_idx, seat_type, price
),
usual AS (
    SELECT seat_type, hit_set, price AS usual_price
    FROM quote
    GROUP BY seat_type, hit_set, price
    QUALIFY row_number() OVER (PARTITION BY seat_type, hit_set ORDER BY count(*) DESC, price) = 1
)
SELECT seat_type, hit_set, count(*) AS pricings, count(DISTINCT price) AS prices,
    min(price) AS min_price, max(price) AS max_price, usual_price,
    count(*) FILTER (price <> usual_price) AS deviating
FROM quote JOIN usual USING (seat_type, hit_set)
GROUP BY ALL
HAVING prices > 1
