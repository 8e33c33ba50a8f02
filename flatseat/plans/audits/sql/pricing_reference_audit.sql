WITH mention AS (
    SELECT mid, unnest(t.pricingreferences).pricingid AS pricingId, true AS on_seat FROM seat
    UNION ALL SELECT mid, g.pricingid, false FROM pricing
),
counted AS (
    SELECT mid, pricingId, count(*) FILTER (on_seat) AS seat_references,
        count(*) FILTER (NOT on_seat) AS pricings
    FROM mention
    WHERE pricingId IS NOT NULL
    GROUP BY ALL
)
SELECT mid AS message_id, pricingId,
    CASE
        WHEN pricings = 0 THEN 'missing_pricing'
        WHEN pricings > 1 THEN 'repeated_pricing'
        WHEN seat_references = 0 THEN 'unreferenced'
    END AS problem,
    seat_references, pricings
FROM counted
WHERE problem IS NOT NULL
